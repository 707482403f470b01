"""Draws documents so that their words resemble those of a target collection.

Words are hashed into buckets.  The logarithm of how much more often a bucket
occurs in the target than in the corpus is its gain, and a document's weight is the
sum of the gains of its words.  Adding Gumbel noise to the weights and taking
the highest scores draws without replacement in proportion to the weights.

The lowest score to be drawn is found without sorting the corpus.  Each partition
reports the median of the keys that are still possible and how many it has; the
median of these medians, weighted by those numbers, has at least a quarter of all
possible keys on either side, so each pass discards one of the sides.  Only the
documents drawn are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscope.llm.text import WordTable, use_text_batches, utf8
from txnscope.session import checkpoint_root

BUCKETS = 10_000
FEATURE_WORDS = 1  # longest run of words that is a feature
LEAST_WORDS = 20  # of a document that may be drawn
PERCENT = 10  # of these documents that is drawn
SEED = 2024
GAIN_SCALE = 1000
NO_ID = -2**63  # sorts documents without an id first

# Lower-cases A-Z; every other ASCII character but letters and digits parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _features(text: bytes, longest: int) -> Iterator[bytes]:
    words = text.translate(WORD_BYTES).split()
    runs = (map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, longest + 1))
    return chain(words, *runs)


def _bucket_table(buckets: int) -> WordTable:
    return WordTable(lambda feature: zlib.crc32(feature) % buckets)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = FEATURE_WORDS) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket.  Tasks add up their own texts first."""
    use_text_batches(texts.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, counts = _bucket_table(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(np.fromiter(map(table.__getitem__, _features(text, longest)), np.int64), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": held, "n": counts[held]})

    rows = (texts.select(utf8("text").alias("text")).mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].astype(np.int64)] = rows["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the logarithm of each bucket's share in the target over its share in the corpus, all counts one higher."""
    n = len(corpus)
    ratio = (target + 1.0) * (float(corpus.sum()) + n) / ((corpus + 1.0) * (float(target.sum()) + n))
    return np.floor(GAIN_SCALE * np.log(ratio)).astype(np.int64)


def seeded_noise(doc_id: Column | str, seed: int = SEED) -> Column:
    """Gumbel noise in whole thousandths, fixed by the seed and the id; a null id counts as an empty one."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(column.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-GAIN_SCALE * F.log(-F.log(uniform)))


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = FEATURE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each document."""
    use_text_batches(docs.sparkSession)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = _bucket_table(len(gains))
        for texts in batches:
            rows = []
            for text in texts:
                found = np.fromiter(map(table.__getitem__, _features(text, longest)), np.int64)
                # All runs of n words of a text are n - 1 fewer than its words.
                words = len(text.translate(WORD_BYTES).split()) if longest > 1 else len(found)
                rows.append((words, len(found), int(gains[found].sum())))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return docs.select("doc_id", weighed(utf8("text")).alias("w")).select("doc_id", "w.*")


def _medians(scores: np.ndarray, ids: np.ndarray) -> tuple:
    """How many keys there are, and the median in the order of the highest score, then the smallest id."""
    if not len(scores):
        return 0, None, None
    order = np.lexsort((ids, -scores))[len(scores) // 2]
    return len(scores), int(scores[order]), int(ids[order])


def cutoff(keys: DataFrame, wanted: int) -> tuple[int, int] | None:
    """The key (score, id) of place ``wanted`` by highest score, then smallest id;
    None if there are fewer keys or none is wanted.

    ``keys`` has the columns ``score`` and ``id``, without nulls, and should be
    checkpointed, as each pass reads it.  A pass sends one row per partition to
    the driver.
    """
    def before(score: Column | np.ndarray, other: Column | np.ndarray, key: tuple[int, int]):
        return (score > key[0]) | ((score == key[0]) & (other < key[1]))

    def after(score: Column | np.ndarray, other: Column | np.ndarray, key: tuple[int, int]):
        return (score < key[0]) | ((score == key[0]) & (other > key[1]))

    def sides(pivot: tuple[int, int] | None):
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = [(batch["score"].to_numpy(), batch["id"].to_numpy()) for batch in batches]
            if parts:
                scores, ids = map(np.concatenate, zip(*parts))
                first = before(scores, ids, pivot) if pivot else np.ones(len(scores), bool)
                last = after(scores, ids, pivot) if pivot else ~first
                yield pd.DataFrame([(side, *_medians(scores[rows], ids[rows])) for side, rows in enumerate([first, last])]
                                   + [(2, len(scores) - first.sum() - last.sum(), None, None)],
                                   columns=["side", "n", "score", "id"]).astype("Int64")
        return count

    left, pivot = keys.select("score", "id"), None
    low = high = None
    while wanted > 0:
        rows = left.mapInPandas(sides(pivot), "side int, n long, score long, id long").where("n > 0").collect()
        of_side = [[row for row in rows if row.side == side] for side in range(3)]
        first, last, equal = (sum(row.n for row in side) for side in of_side)
        if wanted <= first:
            side, size, high = of_side[0], first, pivot
        elif wanted <= first + equal:
            return pivot
        elif wanted <= first + equal + last:
            side, size, low = of_side[1], last, pivot
            wanted -= first + equal
        else:
            return None
        seen = 0
        for row in sorted(side, key=lambda row: (-row.score, row.id)):
            seen += row.n
            if 2 * seen >= size:
                pivot = row.score, row.id
                break
        left = keys.select("score", "id")
        if low:
            left = left.where(after(F.col("score"), F.col("id"), low))
        if high:
            left = left.where(before(F.col("score"), F.col("id"), high))
    return None


def ranked(rows: DataFrame) -> DataFrame:
    """Adds ``rank``: 1, 2, 3... by highest ``score``, then smallest ``id``.  Sorts range by range and counts the ranges before."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.asc("id")]
    dealt = rows.repartitionByRange(partitions, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    # At most one row per shuffle partition.
    before = (dealt.groupBy("_range").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).drop("_n"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (dealt.join(F.broadcast(before), "_range").withColumn("rank", F.col("_before") + place)
            .select(*rows.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS, longest: int = FEATURE_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank), one row per row of ``docs``.

    ``rank`` numbers the documents that are drawn, ``percent`` of those with at
    least ``least_words`` words, and is null for all others.  Reads ``doc_id``
    (an integer) and ``text`` of the documents and ``text`` of the target.  Null and empty texts
    have no features and weight 0.  Of equal scores the smaller id comes first,
    a null id before all; rows that repeat an id and a text are drawn one by one.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = (weigh(docs, gains, longest).withColumn("score", F.col("weight") + seeded_noise("doc_id", seed))
              .withColumn("id", F.coalesce("doc_id", F.lit(NO_ID))).checkpoint())
    eligible = scored.where(F.col("n_words") >= least_words)
    wanted = percent * eligible.count() // 100
    last = cutoff(eligible, wanted)
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= least_words) & (
        (F.col("score") > last[0]) | ((F.col("score") == last[0]) & (F.col("id") <= last[1])))
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")  # copies of the last may be one too many
    return (ranked(scored.where(drawn)).select(*columns, rank)
            .unionAll(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))))
