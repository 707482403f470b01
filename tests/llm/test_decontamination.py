import random
from collections import Counter

from pyspark.sql import functions as F

from txnscope.llm.decontamination import benchmark_passages, best_span, drop_contaminated


def test_exact_and_edited_items_are_found(spark, make_docs, prose):
    items = [(1, prose(1, 40)), (2, prose(2, 16)), (3, "two words"), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = items[0][1].split()
    edited = " ".join([*words[:2], "changed", *words[3:]])
    halved = " ".join(words[:20])
    docs = make_docs([
        (10, f"{prose(7, 50)} {items[0][1].upper()}! {prose(8, 3000)}"), (11, f"{prose(9, 5)}\n{edited}."), (12, halved),
        (13, prose(11, 400)), (14, items[1][1]), (14, items[1][1]), (15, "Just two; words"), (None, items[1][1]), (16, None), (17, ""),
    ])
    found = {(r.doc_id, r.item_id): r for r in benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {(10, 1), (11, 1), (14, 2), (15, 3), (None, 2)}
    assert (found[10, 1].start_word, found[10, 1].n_words, found[10, 1].similarity) == (50, 40, 1.0)
    assert found[11, 1].start_word == 5 and 0.8 <= found[11, 1].similarity < 1
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [12, 13, 16, 17]
    assert benchmark_passages(docs, benchmark.where("false")).count() == 0
    assert benchmark_passages(docs.where("false"), benchmark).count() == 0


def test_items_with_a_word_more_or_less_are_found(spark, make_docs, prose):
    items = {n: prose(n, n) for n in (44, 45, 46, 47, 48, 100)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = []
    for n, text in items.items():
        words, middle = text.split(), n // 2
        longer, shorter = [*words[:middle], "added", *words[middle:]], [*words[:middle], *words[middle + 1:]]
        docs += [(n, f"{prose(n + 500, 30)} {' '.join(longer)} {prose(n + 600, 30)}"),
                 (-n, f"{prose(n + 700, 30)} {' '.join(shorter)} {prose(n + 800, 30)}")]
    found = {r.doc_id: r for r in benchmark_passages(make_docs(docs), benchmark).collect()}
    assert set(found) == {i for i, _ in docs} - {-44}  # 35 of 44 shingles are below the least similarity
    assert all(r.item_id == abs(i) and r.similarity >= 0.8 for i, r in found.items())
    assert (found[44].start_word, found[44].n_words, found[44].similarity) == (30, 45, 0.8)


def test_best_span_equals_trying_all(spark):
    rng = random.Random(1)
    rows = [([rng.choice("abcdef") for _ in range(9)], [rng.choice("abcdeg") for _ in range(6)]) for _ in range(60)]

    def similarity(span, item):
        shared = (Counter(span) & Counter(item)).total()
        return shared / (len(span) + len(item) - shared)

    found = spark.createDataFrame(rows, "a array<string>, b array<string>").select("a", "b", best_span(F.col("a"), F.col("b")).alias("s"))
    for a, b, s in found.collect():
        assert s.similarity == max(similarity(a[i:j], b) for i in range(9) for j in range(i + 1, 10))
        assert s.similarity == similarity(a[-s.before:s.n_shingles - s.before], b)


def test_long_documents_and_many_items_without_broadcast(spark, make_docs, prose, monkeypatch):
    """Each document holds the items that it should, also where nothing is sent to all executors."""
    monkeypatch.setattr("txnscope.llm.text.MOST_BROADCAST_ROWS", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        items = [(i, prose(i, 40)) for i in range(60)]
        docs = [(i, " ".join(part for j in range(i, 60, 20) for part in (prose(1000 + j, 6000), items[j][1]))) for i in range(20)]
        found = benchmark_passages(make_docs(docs), spark.createDataFrame(items, "item_id long, text string"))
        assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i % 20, i) for i in range(60)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
