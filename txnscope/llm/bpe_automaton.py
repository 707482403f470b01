"""Byte-pair encoding and decoding by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merges can leave.  It
begins with one state from which every symbol leads back to it.  Each merge of a
``left`` and a ``right`` token then adds a gadget: after ``left``, ``right`` is no
longer possible, and wherever ``left`` may stand, so may the merged token, which
leads where ``right`` led.  All arcs of a token lead to one state, and tokens
that the same states allow share a column, so the arcs are a table of bits.

Every beginning of a word has one accepted sequence.  Encoding a word therefore
takes one pass: the state at each place follows from the one token that an
earlier state allows there.  Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.text import LATIN_LETTERS, PUNCTUATION, WordTable, utf8

START, WORD_END = 0, 1  # states
ANYWHERE, NOWHERE = 0, 1  # columns: of symbols at first, and of tokens that no merge can leave


class Automaton(NamedTuple):
    """``allowed[state]`` holds a bit for each column; ``target`` and ``column``
    are by token id, and ``ends_word`` marks tokens that only end words."""

    allowed: list[bytes]
    target: np.ndarray
    column: np.ndarray
    ends_word: np.ndarray


def compile_merges(vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str) -> Automaton:
    """The automaton of merges in their order.  Symbols of which no merge makes
    one are the alphabet; those that end with ``word_end`` only end words."""
    size = max(vocabulary.values(), default=-1) + 1
    target, column = np.zeros(size, np.int32), np.zeros(size, np.int32)
    ends_word = np.zeros(size, bool)
    allowed = np.zeros((1024, 1024), bool)
    allowed[START, ANYWHERE] = True
    merged = {left + right for left, right in merges}
    for symbol in vocabulary.keys() - merged:
        token = vocabulary[symbol]
        ends_word[token] = len(symbol) > 1 and symbol.endswith(word_end)
        target[token] = WORD_END if ends_word[token] else START
    # How many tokens lead to each state (words also begin at the first) and share each column.
    leading = np.bincount(target, minlength=len(merges) + 2)
    leading[START] += 1
    sharing = np.bincount(column, minlength=len(merges) + 2)
    states = columns = 2
    for pair in merges:
        if max(states, columns) == len(allowed):
            allowed = np.pad(allowed, (0, len(allowed)))
        left, right = map(vocabulary.__getitem__, pair)
        token = vocabulary["".join(pair)]
        after = target[left]
        possible = allowed[after, column[right]]
        leading[target[token]] -= 1
        sharing[column[token]] -= 1
        target[token], ends_word[token] = target[right], ends_word[right]
        leading[target[token]] += 1
        if possible:
            if leading[after] > 1:
                leading[after] -= 1
                allowed[states] = allowed[after]
                after = target[left] = states
                leading[after] = 1
                states += 1
            if sharing[column[right]] > 1:
                sharing[column[right]] -= 1
                allowed[:states, columns] = allowed[:states, column[right]]
                column[right] = columns
                sharing[columns] = 1
                columns += 1
            allowed[after, column[right]] = False
        column[token] = column[left] if possible else NOWHERE
        sharing[column[token]] += 1
    packed = np.packbits(allowed[:states, :columns], axis=1, bitorder="little")
    return Automaton([row.tobytes() for row in packed], target, column, ends_word)


class Tokenizer:
    """Encodes and decodes texts with an automaton.

    ``path`` is a tokenizer file of byte-pair merges with word ends that splits
    at white space and drops it.  Its own rules normalise texts and split words.
    """

    def __init__(self, path: str, automaton: Automaton):
        from tokenizers import Tokenizer as Rules

        settings = _settings(path)
        self.rules = Rules.from_file(path)
        added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.added = {text: array("I", [token]).tobytes() for text, token in added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        labels = settings["model"]["vocab"] | added
        self.labels = [""] * (max(labels.values(), default=-1) + 1)
        for label, token in labels.items():
            self.labels[token] = label
        self.allowed = automaton.allowed
        # By the symbols that a token stands for: its target, the place of its bit, its id.
        self.inner, self.last = {}, {}
        word_end = settings["model"]["end_of_word_suffix"]
        for label, token in settings["model"]["vocab"].items():
            column = int(automaton.column[token])
            arc = int(automaton.target[token]), column >> 3, 1 << (column & 7), array("I", [token]).tobytes()
            if automaton.ends_word[token]:
                self.last[label.removesuffix(word_end)] = arc
            else:
                self.inner[label] = arc
        self.byte_symbols = _byte_symbols()
        self.letters = WordTable(self.encode_word, 128_000_000)
        self.words = WordTable(self.encode_part, 128_000_000)

    def encode_word(self, symbols: str) -> bytes:
        """Ids of one word, given as the vocabulary's symbols for its bytes."""
        allowed, find, size = self.allowed, self.inner.get, len(symbols)
        possible, arcs = [allowed[START]], [None]
        for end in range(1, size + 1):
            if end == size:
                find = self.last.get
            start = end
            while True:  # one token ends here
                if not start:
                    raise ValueError(f"the vocabulary lacks a symbol of {symbols[:end]!r}")
                start -= 1
                arc = find(symbols[start:end])
                if arc and possible[start][arc[1]] & arc[2]:
                    break
            possible.append(allowed[arc[0]])
            arcs.append((start, arc[3]))
        ids, at = [], size
        while at:
            at, token = arcs[at]
            ids.append(token)
        ids.reverse()
        return b"".join(ids)

    def encode_part(self, part: bytes) -> bytes:
        """Ids of a part of a text without white space."""
        start = part.rstrip(PUNCTUATION)
        if start.isalpha():  # A-Z only, as these are bytes
            letters = start.lower().decode()
        else:
            letters = start.decode("utf-8", "replace")
            if not LATIN_LETTERS.fullmatch(letters):
                return self._encode_any(part.decode("utf-8", "replace"))
            letters = letters.lower().encode().decode("latin-1").translate(self.byte_symbols)
        if len(start) == len(part):
            return self.letters[letters]
        return self.letters[letters] + self.words[part[len(start):]]

    def _encode_any(self, text: str) -> bytes:
        ids = []
        for piece in self.added_pattern.split(text) if self.added_pattern else [text]:
            if piece in self.added:
                ids.append(self.added[piece])
            elif piece:
                words = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(piece))
                ids += [self.letters[word] for word, _ in words]
        return b"".join(ids)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))

    def decode(self, ids: bytes) -> str:
        """The labels of the tokens, parted by blanks; unknown ids have none."""
        tokens = np.frombuffer(ids, "<u4")
        return " ".join(map(self.labels.__getitem__, tokens[tokens < len(self.labels)].tolist()))


def _byte_symbols() -> dict[int, int]:
    """The visible character that stands for each byte in byte-level vocabularies:
    itself if visible, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in visible)}


def _settings(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@functools.lru_cache(maxsize=2)
def _compiled(path: str) -> Automaton:
    model = _settings(path)["model"]
    return compile_merges(model["vocab"], [tuple(pair) for pair in model["merges"]], model["end_of_word_suffix"])


_tokenizers: dict[str, Tokenizer] = {}  # of this worker


def _tokenizer(path: str, automaton) -> Tokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = Tokenizer(path, automaton.value)
    return _tokenizers[path]


def token_ids(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Token ids of each text as binary, little-endian 32-bit numbers.

    No tokens are added; those written out in a text are recognised.  Null and
    empty texts have no ids.  The automaton is compiled once and sent to the
    workers; its size depends on the vocabulary alone.
    """
    automaton = spark.sparkContext.broadcast(_compiled(tokenizer_path))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(tokenizer_path, automaton)
        for texts in batches:
            yield texts.map(tokenizer.encode)

    return encode(utf8(text))


def decoded_text(spark: SparkSession, ids: Column | str, tokenizer_path: str) -> Column:
    """The labels of token ids (as :func:`token_ids` gives them) as one text, parted by blanks; null ids give an empty text."""
    automaton = spark.sparkContext.broadcast(_compiled(tokenizer_path))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(tokenizer_path, automaton)
        for column in batches:
            yield column.map(tokenizer.decode)

    return decode(F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.lit(b"")))
