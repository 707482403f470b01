"""Near-duplicate groups from SimHash fingerprints.

Two fingerprints that differ in at most ``d`` bits agree in at least ``8 - d`` of
their eight bytes, each at its own position.  An inverted index on single
positions would put one row in 256 into each posting list, and tallying the
pairs of such lists would be quadratic.  The index therefore holds one posting
list for each choice of ``8 - d`` positions and their bytes: a pair meets in it
exactly if its tally of shared positional bytes reaches the guaranteed minimum.
What remains free in a list is ``d`` bytes, which also bounds its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.llm.components import connected_components
from txnscope.llm.text import broadcast_if_small, free_name, row_key, use_text_batches, utf8
from txnscope.session import checkpoint_root

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is set if more than half of the shingle
    hashes have it.  Text without words gives zero."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    hashes = np.array([xxh64_intdigest(shingle, HASH_SEED) for shingle in map(b" ".join, zip(*shifted))], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash fingerprint of each text as a long; a null text counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints(utf8(text))


def _masks(most_bits: int) -> list[int]:
    """For each choice of ``most_bits`` free byte positions, the mask of the other bytes, signed."""
    masks = []
    for free in combinations(range(8), most_bits):
        mask = sum(0xFF << 8 * position for position in range(8) if position not in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def links_within(members: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect the members exactly as all pairs within ``most_bits``
    bits do: at most one link per member, found by search from member to member."""
    # Unsigned, since numpy counts the bits of a negative number's absolute value.
    rest, found = members.astype(np.int64).view(np.uint64), []
    while len(rest):
        group, rest = [rest[0]], rest[1:]
        for member in group:
            near = np.bitwise_count(rest ^ member) <= most_bits
            found += [(int(member.view(np.int64)), int(other)) for other in rest[near].view(np.int64)]
            group += list(rest[near])
            rest = rest[~near]
            if not len(rest):
                break
    return found


def fingerprint_links(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within
    ``most_bits`` bits of each other.  ``fingerprints`` has one distinct long column."""
    if not 1 <= most_bits <= 3:
        raise ValueError("most_bits must be 1, 2 or 3")
    value = F.col(fingerprints.columns[0])
    entries = F.array(*[F.struct(F.lit(i).alias("positions"), value.bitwiseAND(F.lit(mask)).alias("bytes"))
                        for i, mask in enumerate(_masks(most_bits))])
    # Fingerprints are small beside their postings: spread them before they multiply.
    spread = fingerprints.repartition(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    postings = (spread.select(value.alias("value"), F.explode(entries).alias("entry"))
                .groupBy("entry").agg(F.collect_list("value").alias("members")).where("size(members) > 1"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for members in batch["members"] for link in links_within(np.asarray(members), most_bits)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return postings.select("members").mapInPandas(verify, "a long, b long").distinct()


def _grouped(marked: DataFrame, most_bits: int) -> DataFrame:
    """(fingerprint, component) for each distinct fingerprint of ``marked``."""
    distinct = marked.select("fingerprint").distinct()
    components = connected_components(fingerprint_links(distinct, most_bits))
    return (distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs``.

    Documents whose fingerprints differ in at most ``most_bits`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that links lead to,
    itself included.  Reads ``doc_id`` and ``text`` only.  Null and empty texts
    have fingerprint zero and are linked like any other; ``component_id`` is
    null only where no row of the group has an id.
    """
    use_text_batches(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")).checkpoint()
    grouped = _grouped(marked, most_bits)
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).join(grouped, "fingerprint")
    smallest = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents without near-duplicates of others, their columns unchanged.

    Of each group one row stays: the one with the smallest id, or any one if no
    row of the group has an id.
    """
    use_text_batches(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", row_key().alias("row_key"), fingerprint("text", shingle_words).alias("fingerprint"))
    marked = marked.checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    key = free_name(docs, "row_key")
    first = (marked.groupBy("fingerprint", "row_key").agg(F.min(order).alias("row"), F.count("*").alias("rows"))
             .groupBy("fingerprint").agg(F.min("row").alias("row"), F.min_by("rows", "row").alias("rows"))
             .join(_grouped(marked, most_bits), "fingerprint")
             .groupBy("component").agg(F.min("row")["row_key"].alias(key), F.min_by("rows", "row").alias("rows"))
             .checkpoint())
    keyed = docs.withColumn(key, row_key())
    once = keyed.join(broadcast_if_small(first.where("rows = 1").select(key)), key, "left_semi")
    repeated = first.where("rows > 1").select(key)
    if not repeated.isEmpty():
        once = once.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates([key]))
    return once.select(*docs.columns)
