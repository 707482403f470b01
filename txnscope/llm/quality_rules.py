"""Quality rules: plain text counts plus how well a public vocabulary fits the text.

A tokenizer trained on ordinary prose needs few tokens for ordinary prose.  Text
that is symbol noise, shouting or one word over and over shows in the
characters per token, in the share of byte-fallback tokens and in the entropy of
the tokens used.  Fixed limits per language reject what no prose gives; closer
limits are derived from the documents themselves, by language and length, since
languages fit the vocabulary differently and short texts scatter more.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import broadcast_if_small, free_name, row_key, use_text_batches, utf8
from txnscope.session import checkpoint_root

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Least characters per token, largest share of byte-fallback tokens and least
# entropy of the tokens in bits, by language code.  They lie well outside what
# prose gives (two to five characters, no bytes, above 5.5 bits).  "" holds for
# all other languages, whose scripts the vocabulary may cover with bytes only.
BANDS = {
    "en": (1.5, 0.05, 4.5),
    "de": (1.5, 0.05, 4.5),
    "fr": (1.4, 0.05, 4.5),
    "es": (1.4, 0.05, 4.5),
    "": (0.3, 1.0, 3.5),
}

# Closer limits lie this many standard deviations from the median of the documents
# of a language and length, if there are enough of them.  The deviation counts as
# a share of the median at least, so that a group of near copies does not shut out the rest.
DEVIATIONS = 3.5
LEAST_DEVIATION = 0.005
LEAST_DOCUMENTS = 30
BYTE_SHARE_MARGIN = 0.05
ALL_LENGTHS = -1

# Tokens over which an entropy is taken that does not grow with the text.
WINDOW_TOKENS = 64

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, byte_share double, token_entropy double, window_entropy double"
)


class WordTokens(dict):
    """Numbers the words it meets and keeps the vocabulary's tokens of each."""

    MOST_BYTES = 100_000_000
    WORD_BYTES = 150  # what a word takes beside itself and its tokens

    def __init__(self, model_path: str):
        import sentencepiece

        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = self.processor.get_piece_size()
        self.byte_piece = np.fromiter(map(self.processor.is_byte, range(size)), bool, size)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.bytes = 0
        self.new: list[bytes] = []
        self.chars = np.empty(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        self.tokens = np.empty(0, np.int32)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def number(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def encode_new(self) -> None:
        words = [word.decode("utf-8", "replace") for word in self.new]
        coded = self.processor.encode(words, num_threads=1) if words else []
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        self.chars = np.concatenate([self.chars, np.fromiter(map(len, words), np.int64, len(words))])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(coded), np.int32, lengths.sum())])
        self.bytes += sum(map(len, self.new)) + self.WORD_BYTES * len(self.new) + 4 * int(lengths.sum())
        self.new = []

    def tokens_of(self, numbers: np.ndarray) -> np.ndarray:
        """The tokens of these words, in order."""
        lengths = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.cumsum(lengths)
        return self.tokens[np.repeat(self.starts[numbers] - ends + lengths, lengths) + np.arange(ends[-1])]


@functools.lru_cache(maxsize=2)
def _word_tokens(model_path: str) -> WordTokens:
    return WordTokens(model_path)


def repeated_words(numbers: np.ndarray) -> int:
    """Words that lie in a window of three words found at least twice."""
    if len(numbers) < 4:
        return 0
    if numbers.max() < 1 << 21:
        windows = numbers[:-2] << 42 | numbers[1:-1] << 21 | numbers[2:]
    else:
        pairs = np.unique(numbers[:-1] << 31 | numbers[1:], return_inverse=True)[1]
        windows = pairs[:-1] << 31 | numbers[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    inside = np.zeros(len(numbers), bool)
    for shift in range(3):
        inside[shift:len(numbers) - 2 + shift] |= again
    return int(inside.sum())


def window_entropy(tokens: np.ndarray) -> float:
    """Mean entropy in bits of the tokens in each full window; a shorter text is one window."""
    width = min(WINDOW_TOKENS, len(tokens))
    windows = np.sort(tokens[:len(tokens) // width * width].reshape(-1, width), axis=1)
    first = np.ones(windows.shape, bool)
    first[:, 1:] = windows[:, 1:] != windows[:, :-1]
    counts = np.diff(np.append(np.flatnonzero(first), windows.size))
    return float(np.log2(width) - (counts * np.log2(counts)).sum() / windows.size)


def measure(text: bytes, numbers: np.ndarray, known: WordTokens) -> tuple:
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    if not len(numbers):
        return 0, 0, symbols, 0, 0, 0.0, 0.0, 0.0, 0.0
    chars, tokens = int(known.chars[numbers].sum()), known.tokens_of(numbers)
    counts = np.bincount(tokens)
    shares = counts[counts > 0] / len(tokens)
    return (
        len(numbers), chars, symbols, len(lines) - len(set(lines)), repeated_words(numbers),
        chars / len(tokens), float(known.byte_piece[tokens].mean()), float(-(shares * np.log2(shares)).sum()),
        window_entropy(tokens),
    )


def quality_measures(text: Column | str, model_path: str) -> Column:
    """A struct of the measures of each text; a null text counts as empty and
    gives zeros.  ``model_path`` names a sentencepiece model."""

    @F.pandas_udf(MEASURES)
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _word_tokens(model_path)
        for texts in batches:
            if known.bytes > known.MOST_BYTES:
                known.forget()
            numbered = [known.number(text.split()) for text in texts]
            known.encode_new()
            rows = [measure(text, numbers, known) for text, numbers in zip(texts, numbered)]
            yield pd.DataFrame(rows, columns=[part.split()[0] for part in MEASURES.split(", ")])

    return measures(utf8(text))


def base_failed(measures: Column) -> Column:
    """Too short, or more than half of the words in repeated windows."""
    words = measures["n_words"]
    return (words < MIN_WORDS) | (measures["n_repeat_words"] * 100 > words * MAX_REPEATED_PERCENT)


def within_bands(measures: Column, lang: Column, bands: dict[str, tuple[float, float, float]] | None = None) -> Column:
    """Whether the tokenizer measures lie in the bands of the language."""
    bands = BANDS if bands is None else bands

    def accepted(band: tuple[float, float, float]) -> Column:
        chars, byte_share, entropy = band
        return ((measures["chars_per_token"] >= chars) & (measures["byte_share"] <= byte_share)
                & (measures["token_entropy"] >= entropy))

    verdict = accepted(bands[""])
    for code, band in bands.items():
        if code:
            verdict = F.when(lang == code, accepted(band)).otherwise(verdict)
    return verdict


def _length_class(measures: Column) -> Column:
    return F.floor(F.log2(F.greatest(measures["n_words"], F.lit(1)))).cast("int")


def closer_limits(measured: DataFrame) -> DataFrame:
    """(of_lang, of_length, limits): the limits that the documents of a language set, by length class.

    ``measured`` has ``lang`` and the measures ``m``.  Documents that fail the base
    rules have no say, and copies count once.  ``ALL_LENGTHS`` stands for a language
    as a whole, for lengths with too few documents of their own.
    """
    m = F.col("m")
    # Rounded values are few, which keeps exact percentiles small at any number of documents.
    values = [F.round(m[name], 3).alias(name) for name in ("chars_per_token", "window_entropy", "byte_share")]
    counted = (measured.where(~base_failed(m))
               .select(F.coalesce("lang", F.lit("")).alias("of_lang"), _length_class(m).alias("length"),
                       m["n_words"], m["word_chars"], *values).distinct()
               .withColumn("of_length", F.explode(F.array("length", F.lit(ALL_LENGTHS)))))

    def least(name: str) -> Column:
        # Bad texts lie below the median, so the spread is taken above it.
        middle, upper = F.percentile(name, F.lit(0.5)), F.percentile(name, F.lit(0.75))
        return middle - DEVIATIONS * F.greatest((upper - middle) / 0.6745, middle * LEAST_DEVIATION)

    return (counted.groupBy("of_lang", "of_length")
            .agg(F.count("*").alias("n"), F.struct(
                least("chars_per_token").alias("chars"), least("window_entropy").alias("entropy"),
                (F.percentile("byte_share", F.lit(0.75)) + BYTE_SHARE_MARGIN).alias("byte_share")).alias("limits"))
            .where(F.col("n") >= LEAST_DOCUMENTS).drop("n"))


def _judged(docs: DataFrame, model_path: str, keys: list[str]) -> DataFrame:
    """The ``keys`` of each row with its measures ``m``, ``base_failed`` and ``kept``."""
    use_text_batches(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    measured = docs.select(*keys, "lang", quality_measures("text", model_path).alias("m")).checkpoint()
    limits = closer_limits(measured).checkpoint()
    m, of_lang = F.col("m"), F.coalesce("lang", F.lit("")) == F.col("of_lang")
    by_length = limits.withColumnRenamed("limits", "own")
    overall = limits.where(F.col("of_length") == ALL_LENGTHS).drop("of_length")
    joined = (measured.join(broadcast_if_small(by_length), of_lang & (_length_class(m) == F.col("of_length")), "left")
              .drop("of_lang", "of_length").join(broadcast_if_small(overall), of_lang, "left"))
    limit = F.coalesce("own", "limits")
    close = limit.isNull() | ((m["chars_per_token"] >= limit["chars"]) & (m["window_entropy"] >= limit["entropy"])
                              & (m["byte_share"] <= limit["byte_share"]))
    failed = base_failed(m)
    return joined.select(*keys, "m", failed.alias("base_failed"),
                         (~failed & within_bands(m, F.col("lang")) & close).alias("kept"))


def judge_quality(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``.

    Reads ``doc_id``, ``text`` and ``lang``; other columns are ignored.  Null
    and empty texts have no words and are rejected; repeated rows are judged
    each on its own.
    """
    return _judged(docs, model_path, ["doc_id"]).select("doc_id", "m.*", "base_failed", "kept")


def keep_good_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """The documents that pass all rules, with their columns unchanged."""
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(row_key(), "lang"))
    rejected = _judged(keyed, model_path, [key]).where("not kept").select(key).distinct().checkpoint()
    return keyed.join(broadcast_if_small(rejected), key, "left_anti").select(*docs.columns)
