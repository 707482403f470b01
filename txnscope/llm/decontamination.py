"""Finds benchmark items inside documents, exact or lightly edited.

Windows as long as an item are fingerprinted with SimHash and looked up in a
multi-index: a fingerprint within the radius of an item's agrees with it in at
least one of ``RADIUS + 1`` blocks of bits.  Pairs within the radius are verified
by the exact similarity of their weighted five-word shingles.  Where words were
added or left out, no window of the item's length may be similar enough, so shorter
and longer spans around it are verified too.

A span can reach the similarity only if it contains one of any few shingles of
the item, so windows are cut only where such an anchor of an item occurs, and
begin where the item would.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import broadcast_if_small, free_name, row_key, whole_text
from txnscope.session import checkpoint_root

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# Random 64-bit fingerprints differ in 32 bits; those of an item and a window of its
# length in 10 at similarity 0.8, and in 13 if a fifth of the item's shingles lack,
# with a standard deviation of 3.
RADIUS = 24


def normal_words(text: Column | str) -> Column:
    """Lower-case runs of letters, marks and digits; a null text has none."""
    return F.array_remove(F.split(F.lower(whole_text(text)), r"[^\p{L}\p{M}\p{N}]+"), "")


def _starts(words: Column, width: Column) -> Column:
    """Positions at which a shingle of ``width`` words begins; null if there is none."""
    return F.when((width > 0) & (F.size(words) >= width), F.sequence(F.lit(0), F.size(words) - width))


def _shingles(words: Column) -> Column:
    """Texts of all shingles; fewer words than a shingle has are one shingle."""
    width = F.least(F.size(words), F.lit(SHINGLE_WORDS))
    return F.transform(_starts(words, width), lambda i: F.array_join(F.slice(words, i + 1, width), " "))


def _hash_at(words: Column, start: Column, width: int) -> Column:
    return F.xxhash64(*[words[start + i] for i in range(width)])


def with_simhash(rows: DataFrame) -> DataFrame:
    """Adds ``shingles``, ``fingerprint`` (a bit is set if more than half of the
    shingle hashes have it) and its ``blocks`` to rows with ``words``."""
    hashes = F.col("hashes")
    one = F.lit(1).cast("long")
    fingerprint = F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda bits, b: F.when(F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1)) * 2 > F.size(hashes),
                               bits.bitwiseOR(F.call_function("shiftleft", one, b))).otherwise(bits))
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    blocks = F.array(*[
        F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << high - low) - 1)) * (RADIUS + 1) + i
        for i, (low, high) in enumerate(zip(edges, edges[1:]))])
    return (rows.withColumn("shingles", _shingles(F.col("words")))
            .withColumn("hashes", F.transform("shingles", lambda shingle: F.xxhash64(shingle)))
            .withColumn("fingerprint", fingerprint).withColumn("blocks", blocks).drop("hashes"))


def _count_of(shingle: Column, shingles: Column) -> Column:
    return F.size(F.filter(shingles, lambda other: other == shingle))


def weighted_similarity(one: Column, other: Column) -> Column:
    """Shared part of the shingles of two lists, each weighted by how often it occurs."""
    shared = F.aggregate(F.array_distinct(one), F.lit(0),
                         lambda n, s: n + F.least(_count_of(s, one), _count_of(s, other)))
    return shared / (F.size(one) + F.size(other) - shared)


def best_span(shingles: Column, item: Column) -> Column:
    """(similarity, before, n_shingles) of the run of shingles most like the item's;
    ``before`` is its start, negated.  Null if none is shared."""
    def used_up(shingle: Column, at: Column) -> Column:
        # A shingle counts in runs that begin after this place: earlier ones
        # hold it as often as the item already.
        earlier = F.filter(F.sequence(F.lit(0), at), lambda i: (i < at) & (F.get(shingles, i) == shingle))
        often = _count_of(shingle, item)
        return F.when(often == 0, F.size(shingles)).otherwise(F.coalesce(F.get(earlier, F.size(earlier) - often), F.lit(-1)))

    def best_from(start: Column, places: Column) -> Column:
        def longer(state: Column, at: Column) -> Column:
            shared = state["shared"] + (F.get(places, at) < start).cast("int")
            length = at - start + 1
            run = F.struct((shared / (F.size(item) + length - shared)).alias("similarity"),
                           (-start).alias("before"), length.alias("n_shingles"))
            return F.struct(shared.alias("shared"), F.greatest(state["best"], run).alias("best"))

        nothing = F.struct(F.lit(0).alias("shared"), F.struct(
            F.lit(0.0).alias("similarity"), F.lit(0).alias("before"), F.lit(0).alias("n_shingles")).alias("best"))
        return F.aggregate(F.sequence(start, F.size(shingles) - 1), nothing, longer, lambda state: state["best"])

    # The array of one element names the places, so that they are found once.
    return F.transform(F.array(F.transform(shingles, used_up)), lambda places: F.array_max(F.transform(
        F.filter(F.sequence(F.lit(0), F.size(shingles) - 1), lambda i: F.get(places, i) < F.size(shingles)),
        lambda start: best_from(start, places))))[0]


def _anchors(items: DataFrame, width: int) -> DataFrame:
    """Hashes of as many shingles of each item as a span at the least
    similarity can lack, plus one, with their places in the item."""
    may_lack = F.floor(F.size("starts") * (1 - LEAST_SIMILARITY) + 1e-9)
    hashed = F.transform("starts", lambda i: F.struct(
        _hash_at(F.col("words"), i, width).alias("anchor"), i.alias("item_at")))
    chosen = F.slice(F.array_sort(hashed), F.lit(1), may_lack.cast("int") + 1)
    return (items.withColumn("starts", _starts(F.col("words"), F.lit(width)))
            .select("item", "n_words", F.inline(chosen)).distinct().checkpoint())


def _places(docs: DataFrame, anchors: DataFrame, width: int) -> DataFrame:
    """(row, item, n_words, begin): where in a document an item would begin, judging by
    an anchor that both hold.  Positions are joined alone, without the documents' words."""
    words = F.col("doc_words")
    return (docs.select("row", words, F.explode(_starts(words, F.lit(width))).alias("at"))
            .select("row", "at", _hash_at(words, F.col("at"), width).alias("anchor"))
            .join(broadcast_if_small(anchors), "anchor")
            .select("row", "item", "n_words", (F.col("at") - F.col("item_at")).alias("begin")).distinct())


def _windows(docs: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """Item-sized windows of the documents at these places, and the shingles
    ``around`` them, from the word ``around_start``, as far as a similar span can reach."""
    words = F.col("doc_words")
    width = F.least("n_words", F.lit(SHINGLE_WORDS))
    start = F.greatest(F.lit(0), F.least(F.col("begin"), F.size(words) - F.col("n_words")))
    reach = F.floor((F.col("n_words") - width + 1) * (1 / LEAST_SIMILARITY - 1) + 1e-9).cast("int")
    around_start = F.greatest(F.lit(0), F.col("start_word") - reach)
    around = F.slice(words, around_start + 1, F.col("start_word") + F.col("n_words") + reach - around_start)
    return (docs.join(broadcast_if_small(places), "row")
            .select(*keys, words, "item", "n_words", start.alias("start_word"))
            .select(*keys, "item", "n_words", "start_word",
                    F.array_join(F.slice(words, F.col("start_word") + 1, F.col("n_words")), " ").alias("window"),
                    around_start.alias("around_start"), F.array_join(around, " ").alias("around"))
            .distinct())


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys, item_id, start_word, n_words, similarity): which documents hold which items.

    One row per document and item, for the window of the item's length most like
    it or, if none is similar enough, the most similar span of another length;
    ``start_word`` counts the document's normalised words from 0.  ``keys``
    names the columns that identify a document, ``doc_id`` by default; rows that
    repeat them are reported once.  Case and punctuation are ignored.  Items
    shorter than a shingle must occur word for word; null and empty texts on
    either side match nothing.
    """
    checkpoint_root(docs.sparkSession)
    keys = keys or ["doc_id"]
    items = (benchmark.select("item_id", normal_words("text").alias("words"))
             .withColumn("n_words", F.size("words")).where("n_words > 0").withColumn("item", F.xxhash64("item_id", "words")))
    width = F.least("n_words", F.lit(SHINGLE_WORDS))
    worded = docs.select(*keys, row_key().alias("row"), normal_words("text").alias("doc_words"))
    places = docs.sparkSession.createDataFrame([], "row long, item long, n_words int, begin int")
    for (shingle_words,) in items.select(width).distinct().collect():  # five at most
        places = places.unionAll(_places(worded, _anchors(items.where(width == shingle_words), shingle_words), shingle_words))
    found = _windows(worded, places.checkpoint(), keys)
    # The windows are few beside the documents: spread them for the work on each.
    found = found.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    windows = with_simhash(found.withColumn("words", F.split("window", " "))).drop("words", "window").checkpoint()
    wanted = with_simhash(items).select(
        "item", "item_id", F.col("shingles").alias("item_shingles"),
        F.col("fingerprint").alias("item_fingerprint"), F.col("blocks").alias("item_blocks")).checkpoint()
    first_shared = F.array_min(F.array_intersect("blocks", "item_blocks"))
    near = (windows.withColumn("block", F.explode("blocks"))
            .join(wanted.withColumn("block", F.explode("item_blocks")), ["item", "block"])
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
            .where(F.col("block") == first_shared).checkpoint())
    similarity = weighted_similarity(F.col("shingles"), F.col("item_shingles"))
    whole = F.struct(F.lit(True).alias("whole"), F.col("similarity"), (-F.col("start_word")).alias("before"), "n_words")
    span = F.struct(F.lit(False).alias("whole"), F.col("span.similarity"),
                    (F.col("span.before") - F.col("around_start")).alias("before"),
                    (F.col("span.n_shingles") + width - 1).alias("n_words"))
    around_words = F.split("around", " ")
    around = F.transform(_starts(around_words, width), lambda i: F.array_join(F.slice(around_words, i + 1, width), " "))
    held = F.size(F.filter("item_shingles", lambda shingle: F.array_contains("around", shingle)))
    verified = near.withColumn("similarity", similarity)
    similar = verified.where(F.col("similarity") >= LEAST_SIMILARITY).select(*keys, "item_id", whole.alias("best"))
    edited = (verified.where(F.col("similarity") < LEAST_SIMILARITY).withColumn("around", around)
              .where(held >= F.size("item_shingles") * LEAST_SIMILARITY - 1e-9)
              .withColumn("span", best_span(F.col("around"), F.col("item_shingles")))
              .where(F.col("span.similarity") >= LEAST_SIMILARITY).select(*keys, "item_id", span.alias("best")))
    return (similar.unionAll(edited).groupBy(*keys, "item_id").agg(F.max("best").alias("best"))
            .select(*keys, "item_id", (-F.col("best.before")).alias("start_word"), "best.n_words", "best.similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, their columns unchanged."""
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key())
    held = benchmark_passages(keyed, benchmark, [key]).select(key).distinct().checkpoint()
    return keyed.join(broadcast_if_small(held), key, "left_anti").select(*docs.columns)
