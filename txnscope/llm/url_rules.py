"""Applies allow and block rules for hosts and path prefixes to page addresses.

A host written backwards, label by label, begins with its parent domains, so a rule
for a domain covers one interval of the sorted hosts.  Rules and addresses are
dealt out by slices of that order, each slice with the rules whose intervals reach
into it, and sorted.  One sweep over a slice then keeps a stack of the nested rules
that are open at each address.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Addresses looked at for each slice border; they only decide how evenly the
# slices are filled.
SAMPLE_PER_SLICE = 20
DEFAULT_VERDICT = "allow"


class UrlRule(NamedTuple):
    """``verdict`` for a host with its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


WEB_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty for null and where there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels backwards, each ended by a dot: ``org.example.www.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _borders(keys: DataFrame, slices: int) -> list[str]:
    """``slices - 1`` keys that part all keys evenly, from those with the least hashes."""
    sample = sorted(row.key for row in keys.orderBy(F.xxhash64("key")).limit(SAMPLE_PER_SLICE * slices).collect())
    return [sample[i * len(sample) // slices] for i in range(1, slices)] if sample else []


def _slice_of(key: Column, borders: list[str]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, borders)).cast("array<string>"), lambda border: border <= key))


class _Open(NamedTuple):
    """A rule interval that is open, and its rules by path."""

    key: str
    paths: dict[str, tuple[str, str]]


def _best(stack: list[_Open], path: str) -> tuple[str | None, str | None]:
    """The fitting rule with the longest text; of equal ones that of the longer host."""
    best = None, None
    for entry in stack:
        for length in {len(p) for p in entry.paths}:
            found = entry.paths.get(path[:length])
            if found and len(path) >= length and len(found[0]) >= len(best[0] or ""):
                best = found
    return best


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    stack: list[_Open] = []
    at = None
    for batch in batches:
        rows, verdicts = [], []
        columns = (batch[c] for c in ("slice", "key", "is_url", "path", "rule", "verdict"))
        for row, (part, key, is_url, path, rule, verdict) in enumerate(zip(*columns)):
            if part != at:
                at, stack = part, []
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if is_url:
                rows.append(row)
                verdicts.append(_best(stack, path))
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_Open(key, {}))
                stack[-1].paths[path] = rule, verdict
        found = batch.iloc[rows][["page_id", "host", "path"]].reset_index(drop=True)
        found[["rule", "verdict"]] = pd.DataFrame(verdicts, columns=["rule", "verdict"], dtype=object)
        yield found


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """(page_id, host, path, rule, verdict), one row per row of ``pages``.

    ``rules`` has string columns ``host``, ``path`` and ``verdict``; of rules that
    repeat host and path the last verdict by name holds, and rules with nulls or
    without a host are ignored.  The longest fitting rule decides; addresses that
    none fits, null ones among them, get ``default`` and a null ``rule``.  Reads
    ``page_id`` and ``url`` only.
    """
    spark = pages.sparkSession
    url = F.col("url")
    urls = (pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
            # The page's hash behind the host parts a host that has very many pages.
            .withColumn("key", F.concat(host_key(F.col("host")), F.lit("/"), F.hex(F.xxhash64("path", "page_id")))))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = _borders(urls.select("key"), slices)
    wanted = (rules.where("host <> '' and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .where("verdict is not null").withColumn("key", host_key(F.lower("host"))))
    # An interval ends before the first key that does not start with the rule's.
    reach = F.sequence(_slice_of(F.col("key"), borders), _slice_of(F.concat("key", F.lit("\U0010ffff")), borders))
    dealt = urls.select(
        _slice_of(F.col("key"), borders).alias("slice"), "key", F.lit(True).alias("is_url"), "path",
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"), "page_id", "host"
    ).unionByName(wanted.select(
        F.explode(reach).alias("slice"), "key", F.lit(False).alias("is_url"), "path",
        F.concat("host", "path").alias("rule"), "verdict", F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"),
        F.lit(None).cast("string").alias("host")))
    page_id = pages.schema["page_id"].dataType.simpleString()
    return (dealt.repartition(slices, "slice").sortWithinPartitions("slice", "key", "is_url")
            .mapInPandas(_sweep, f"page_id {page_id}, host string, path string, rule string, verdict string")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
