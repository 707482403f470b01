"""Packs tokenized documents into as few fixed-length sequences as it can.

How many pieces there are of each length says all that packing needs, and is at
most ``SEQUENCE_TOKENS`` numbers whatever the corpus holds.  From these numbers a
short list of bin patterns is made: first the sets that provably dominate every
other way to place one of their pieces are fixed, in bulk, until none is left;
the remainder is packed best fit, longest first.  Spark then gives each piece its
rank among those of its length, and the rank decides its place.
"""

from __future__ import annotations

import functools
import os
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.llm.text import LATIN_LETTERS, PUNCTUATION, WordTable, row_key, use_text_batches, utf8
from txnscope.session import checkpoint_root

SEQUENCE_TOKENS = 4096
DOCUMENT_END_ID = 1
# Pieces that are ranked together in one task.
PIECES_PER_BUCKET = 20_000

Pattern = tuple[tuple[int, int], ...]  # (length, how many of it) of one sequence


def _byte_characters() -> dict[int, int]:
    """The visible character that stands for each byte in byte-level vocabularies:
    itself if visible, else the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(others)}


class WordIds:
    """Token ids of words as little-endian 32-bit numbers, encoded when first looked up.

    For tokenizers that fold case, drop white space and part letters from
    punctuation: words can then be encoded apart, and the ids of ``Word.`` are
    those of ``word`` and of ``.``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.byte_characters = _byte_characters()
        self.letters = WordTable(self._encode_letters)
        self.words = WordTable(self._encode_word)

    def _encode_letters(self, letters: str) -> bytes:
        """Ids of lower-case letters, which need no normalising and no splitting."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.byte_characters)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        start = word.rstrip(PUNCTUATION)
        text = start.decode("utf-8", "replace")
        if LATIN_LETTERS.fullmatch(text):
            rest = word[len(start):]
            return self.letters[text.lower()] + (self.words[rest] if rest else b"")
        return array("I", self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()


@functools.lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids): the token ids of each document, then the
    id that ends it, cut into pieces of ``sequence_tokens`` where longer.

    ``ids`` is binary, little-endian 32-bit.  Reads ``doc_id`` and ``text``.  Null
    and empty texts consist of the end alone; repeated rows give repeated pieces.
    """
    use_text_batches(docs.sparkSession)
    end = np.array([DOCUMENT_END_ID], "<u4").tobytes()
    size = 4 * sequence_tokens

    @F.pandas_udf("array<binary>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _word_ids(tokenizer_path).words
        for batch in batches:
            coded = (b"".join(map(known.__getitem__, text.split())) + end for text in batch)
            yield pd.Series([[ids[at:at + size] for at in range(0, len(ids), size)] for ids in coded])

    return (docs.select("doc_id", F.posexplode(pieces(utf8("text"))).alias("piece", "ids"))
            .select("doc_id", "piece", (F.col("piece").cast("long") * sequence_tokens).alias("start"),
                    (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"))


def dominating_sets(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Takes out of ``counts`` all sequences that some best packing is sure to hold.

    A set with a piece dominates if whatever else could join that piece would
    fit in the place of the set's other piece: the piece alone if nothing fits
    with it, with a piece that fills the sequence, or with the longest that fits
    where no two others would.
    """
    fixed = []

    def fix(times: int, *lengths: int) -> None:
        fixed.append((tuple((n, lengths.count(n)) for n in dict.fromkeys(lengths)), times))
        for n in lengths:
            counts[n] -= times
            if not counts[n]:
                del counts[n]

    changed = True
    while changed:
        changed = False
        for length in sorted(counts, reverse=True):
            while counts.get(length):
                room = capacity - length
                others = sorted(n for n in counts if n <= room and (n != length or counts[n] > 1))
                smallest = [n for n in others[:2] for _ in range(min(2, counts[n] - (n == length)))][:2]
                if not others:
                    fix(counts[length], length)
                elif others[-1] == room or len(smallest) < 2 or sum(smallest) > room:
                    partner = others[-1]
                    fix(counts[length] // 2 if partner == length else min(counts[length], counts[partner]), length, partner)
                else:
                    break
                changed = True
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Packs longest first, each piece where it leaves least room; equal sequences are filled together."""
    open_with: dict[int, list[tuple[Pattern, int]]] = {}
    rooms: list[int] = []  # sorted keys of open_with

    def put(pattern: Pattern, room: int, times: int) -> None:
        if times:
            if room not in open_with:
                open_with[room] = []
                insort(rooms, room)
            open_with[room].append((pattern, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                pattern, times = open_with[room].pop()
                if not open_with[room]:
                    del open_with[room], rooms[at]
            else:
                room, pattern, times = capacity, (), left
            fit = room // length
            full = min(times, left // fit)
            put(pattern + ((length, fit),), room - fit * length, full)
            left -= full * fit
            if left and full < times:
                put(pattern + ((length, left),), room - left * length, 1)
                left, full = 0, full + 1
            if pattern:
                put(pattern, room, times - full)
    return [entry for entries in open_with.values() for entry in entries]


def packing_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[Pattern, int]]:
    """Patterns and how often to use each, so that all pieces counted have a place."""
    rest = {length: count for length, count in counts.items() if count}
    return dominating_sets(rest, capacity) + best_fit(rest, capacity)


def _slots(plan: list[tuple[Pattern, int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, pieces per sequence, offset), sorted."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length, fit in pattern:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, fit, offset))
            ranks[length] = rank + fit * times
            offset += fit * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and
    ``length`` (1 to ``capacity``).  Each sequence is filled from 0 without gaps."""
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = _slots(packing_plan(counts, capacity))
    buckets = sum(counts.values()) // PIECES_PER_BUCKET + 1
    keys = slots[:, 0] << 48 | slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        rank, length = ranks.to_numpy(), lengths.to_numpy()
        slot = slots[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
        turn = rank - slot[:, 1]
        return pd.DataFrame({"sequence_id": slot[:, 2] + turn // slot[:, 3],
                             "offset": slot[:, 4] + turn % slot[:, 3] * length})

    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    by_length = Window.partitionBy("length").orderBy("_bucket")
    before = (dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_count"))
              .withColumn("_before", F.sum("_count").over(by_length) - F.col("_count")).drop("_count"))
    in_bucket = Window.partitionBy("length", "_bucket").orderBy("doc_id", "start")
    return (dealt.join(before, ["length", "_bucket"])
            .withColumn("_rank", F.col("_before") + F.row_number().over(in_bucket) - 1)
            .withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def training_sequences(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset): the pieces of all documents with their tokens and places.

    Ordered by ``offset``, the ``ids`` of a ``sequence_id`` are one training
    sequence.  Places are found without the tokens, which are shuffled once.
    Null and empty texts consist of the end alone; repeated rows have a place each.
    """
    pieces = token_pieces(docs.select(F.struct("doc_id", row_key().alias("row")).alias("doc_id"), "text"),
                          tokenizer_path, sequence_tokens)
    pieces = pieces.withColumn("row", F.col("doc_id.row")).withColumn("doc_id", F.col("doc_id.doc_id"))
    places = (place_pieces(pieces.drop("ids"), sequence_tokens).groupBy("row", "piece")
              .agg(F.collect_list(F.struct("sequence_id", "offset")).alias("places")))
    tokens = pieces.groupBy("row", "piece").agg(
        *[F.first(name).alias(name) for name in ("doc_id", "start", "length", "ids")])
    return (tokens.join(places, ["row", "piece"])
            .select("doc_id", "piece", "start", "length", "ids", F.inline("places")))
