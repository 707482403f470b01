"""Text columns as the operators read them."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of one Arrow batch.  Texts can be megabytes long, so batches are kept
# far below Spark's default of 10,000 rows to bound a worker's memory.
ROWS_PER_BATCH = 500

# Rows of a few columns that are sent to all executors at most.
MOST_BROADCAST_ROWS = 1_000_000

# Latin letters that are one composed character each; nothing about them depends
# on what stands beside them.
LATIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-į]+")
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTable(dict):
    """What ``find`` gives for each word, found when first looked up.

    All it keeps stays under ``most_bytes``, whatever the words: it starts anew
    when full, and words longer than ``LONGEST_KEPT`` are found each time.
    """

    LONGEST_KEPT = 100
    ENTRY_BYTES = 75  # what the table itself needs for an entry

    def __init__(self, find: Callable, most_bytes: int = 96_000_000):
        super().__init__()
        self.find = find
        self.most_bytes = most_bytes
        self.bytes = 0

    def __missing__(self, word):
        value = self.find(word)
        if len(word) <= self.LONGEST_KEPT:
            size = sys.getsizeof(word) + sys.getsizeof(value) + self.ENTRY_BYTES
            if self.bytes + size > self.most_bytes:
                self.clear()
                self.bytes = 0
            self.bytes += size
            self[word] = value
        return value


def use_text_batches(spark: SparkSession) -> None:
    """Size Arrow batches for whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def whole_text(text: Column | str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def utf8(text: Column | str) -> Column:
    """The text's UTF-8 bytes.  Splitting bytes with ``bytes.split()`` cuts at
    ASCII white space only, and ``bytes.lower()`` changes A-Z only."""
    return whole_text(text).cast("binary")


def id_remainder(doc_id: Column | str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a stable way to set
    documents aside.  Null for a null id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % divisor


def row_key() -> Column:
    """A hash that tells apart rows with other ids or texts, also where ids are null or repeat."""
    return F.xxhash64("doc_id", "text")


def free_name(rows: DataFrame, name: str) -> str:
    """The name, or one like it if the rows have such a column already."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """The given (checkpointed) narrow rows, marked for broadcast only if they are
    few; a join with more of them shuffles."""
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST_ROWS else rows
