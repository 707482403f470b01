"""Retrieval-backed explanations: query text, exact top-k passages by inner
product, confidence and the explanation sentence.

Top-k search is exact and brute force (inner product, no normalisation).
Requests are dealt in slices and every slice gets the passages sent along, so
that a task reads its requests first and then the passages in batches, keeping
the best ones of each request.  No pairs are written, nothing passes through
the driver, and a task never holds more than a slice and a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.functions.text import percent_one_decimal, plain_decimal_text

# Requests that one task holds while the passages go by.
SLICE_REQUESTS = 50_000
DEFAULT_TOP_K = 3
CONFIDENCE_DIVISOR = 10.0

TOP_FIELDS = [
    T.StructField("top_passage_ids", T.ArrayType(T.LongType())),
    T.StructField("top_texts", T.ArrayType(T.StringType())),
    T.StructField("top_scores", T.ArrayType(T.DoubleType())),
]


def query_text(amount: Column, merchant: Column) -> Column:
    """'fraud prediction amount <amount> merchant <merchant>'; null if either is null."""
    return F.concat(F.lit("fraud prediction amount "), plain_decimal_text(amount), F.lit(" merchant "), merchant)


def _matrix(vectors: pa.Array, name: str, dim: int | None) -> np.ndarray:
    """Vectors as rows; fails with a clear error if one has another length than ``dim`` (or the first)."""
    sizes = vectors.value_lengths().to_numpy()
    dim = int(sizes[0]) if dim is None else dim
    if (sizes != dim).any():
        raise ValueError(f"{name} has {sizes[sizes != dim][0]} values instead of {dim}")
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


class _Slice:
    """Requests of a slice and the best passages so far, ties by the smaller passage id."""

    def __init__(self, asked: pa.Table, query_col: str, k: int) -> None:
        self.asked, self.k = asked, k
        self.queries = _matrix(asked[query_col].combine_chunks(), query_col, None)
        self.scores = np.empty((len(asked), 0))
        self.ids = np.empty((len(asked), 0), np.int64)
        self.texts = np.empty((len(asked), 0), object)

    def read(self, passages: pa.Table) -> None:
        new = self.queries @ _matrix(passages["embedding"].combine_chunks(), "embedding", self.queries.shape[1]).T

        def joined(known: np.ndarray, column: str) -> np.ndarray:
            values = np.array(passages[column].to_pylist(), known.dtype)
            return np.concatenate([known, np.broadcast_to(values, new.shape)], axis=1)

        scores, ids, texts = np.concatenate([self.scores, new], axis=1), joined(self.ids, "passage_id"), joined(self.texts, "text")
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores, self.ids, self.texts = (np.take_along_axis(values, best, axis=1) for values in (scores, ids, texts))

    def result(self, carry: list[str]) -> list[pa.RecordBatch]:
        found = {"top_passage_ids": pa.array(list(self.ids), pa.list_(pa.int64())),
                 "top_texts": pa.array(list(self.texts), pa.list_(pa.string())),
                 "top_scores": pa.array(list(self.scores), pa.list_(pa.float64()))}
        return pa.table({name: self.asked[name] for name in carry} | found).to_batches()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.Table]]:
    """Rows in order, cut where the slice changes or its passages begin."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = 2 * table["_slice"].to_numpy() + table["_is_passage"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield int(keys[start]) // 2, bool(keys[start] % 2), table.slice(start, end - start)


def retrieve_top_k(
    requests: DataFrame,
    passages: DataFrame,
    k: int = DEFAULT_TOP_K,
    query_col: str = "query_vec",
    carry: list[str] | None = None,
) -> DataFrame:
    """One row per request with a query vector: the carried columns plus the
    ids, texts and scores of its top-k passages, best first (ties by the
    smaller passage id).  Copies of a passage are separate passages, and
    repeated requests are answered one by one.  All vectors must have one length;
    null ones are left out, and without passages there are no rows."""
    spark = requests.sparkSession
    carry = list(carry or ["request_id"])
    asked = requests.where(F.col(query_col).isNotNull())
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = max(partitions, -(-asked.count() // SLICE_REQUESTS))
    known = passages.where(F.col("embedding").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_slice"), F.lit(True).alias("_is_passage"),
        F.col("passage_id").cast("long").alias("passage_id"), "text", "embedding")
    dealt = asked.select(*[F.col(name) for name in dict.fromkeys([*carry, query_col])],
                         F.pmod(F.xxhash64(*carry, query_col), F.lit(slices)).cast("int").alias("_slice"),
                         F.lit(False).alias("_is_passage"))
    rows = (dealt.unionByName(known, allowMissingColumns=True).repartition(slices, "_slice")
            .sortWithinPartitions("_slice", "_is_passage"))
    schema = T.StructType([asked.schema[name] for name in carry] + TOP_FIELDS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, open_slice = None, [], None
        for number, is_passage, run in _runs(batches):
            if number != current:
                if open_slice:
                    yield from open_slice.result(carry)
                current, waiting, open_slice = number, [], None
            if not is_passage:
                waiting.append(run)
            elif waiting or open_slice:
                if not open_slice:
                    open_slice, waiting = _Slice(pa.concat_tables(waiting), query_col, k), []
                open_slice.read(run)
        if open_slice:
            yield from open_slice.result(carry)

    return rows.mapInArrow(scan, schema)


def top_k_rows(top: DataFrame, key: str = "request_id") -> DataFrame:
    """Long form: one row per (request, rank) with passage id, text and score."""
    zipped = F.arrays_zip(F.col("top_passage_ids").alias("passage_id"), F.col("top_texts").alias("text"),
                          F.col("top_scores").alias("score"))
    return top.select(key, F.posexplode(zipped).alias("_pos", "_p")).select(
        key,
        (F.col("_pos") + 1).alias("rank"),
        F.col("_p.passage_id").alias("passage_id"),
        F.col("_p.text").alias("text"),
        F.col("_p.score").alias("score"),
    )


def confidence(scores: Column, divisor: float = CONFIDENCE_DIVISOR) -> Column:
    """min(mean of the retrieved scores / divisor, 1.0); no lower bound; null
    when nothing was retrieved."""
    total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(scores) > 0, F.least(total / F.size(scores) / F.lit(divisor), F.lit(1.0)))


# Lead sentence by fraud probability: (probability above, text), checked in
# order; anything else gets the low-risk lead.
RISK_LEADS = [
    (0.7, "HIGH", "HIGH FRAUD RISK: This transaction shows multiple risk factors. "),
    (0.3, "MODERATE", "MODERATE FRAUD RISK: Some suspicious patterns detected. "),
]
LOW_LEAD = ("LOW", "LOW FRAUD RISK: Transaction appears normal. ")


def risk_band(p: Column) -> Column:
    expr = None
    for above, band, _ in RISK_LEADS:
        expr = F.when(p > above, F.lit(band)) if expr is None else expr.when(p > above, F.lit(band))
    return expr.otherwise(F.lit(LOW_LEAD[0]))


def explanation_sentence(p: Column, amount: Column, merchant: Column) -> Column:
    """Lead by risk band, then amount, merchant and probability as a percentage."""
    lead = None
    for above, _, text in RISK_LEADS:
        lead = F.when(p > above, F.lit(text)) if lead is None else lead.when(p > above, F.lit(text))
    lead = lead.otherwise(F.lit(LOW_LEAD[1]))
    return F.concat(
        lead,
        F.lit("Amount of $"),
        plain_decimal_text(amount),
        F.lit(" from merchant '"),
        merchant,
        F.lit("' has "),
        percent_one_decimal(p),
        F.lit(" fraud probability."),
    )
