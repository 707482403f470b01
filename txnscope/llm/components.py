"""Connected components of a graph kept in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.session import checkpoint_root


def _neighbour_minimum(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest node among u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two long columns ``a``, ``b``).

    ``component`` is the smallest node reachable.  Every round links larger
    neighbours, then smaller ones, to the smallest neighbour, until the edges
    form stars; the number of rounds grows with the logarithm of the graph's
    diameter.  Edges stay in Spark, and each round is checkpointed to shared
    storage, so a lost executor costs no earlier round.  Null nodes and loops
    are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _neighbour_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _neighbour_minimum(large)
        links = (small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionAll(small.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component")))
