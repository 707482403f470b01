import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from txnscope.llm.quality_model import rate_quality
from txnscope.llm.quality_rules import judge_quality, keep_good_documents


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = text.split("\n")
    repeats = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(again)


def test_counts_and_verdicts(make_docs, prose, piece_model):
    texts = [prose(1, 80), "a b c d a b c\n\n \na b\na b\né字* |", "no " * 100, "", None, prose(2, 49), "漢字" * 400, "a b a b a b\x85c\x1cd"]
    docs = make_docs(enumerate(texts))
    rows = {r.doc_id: r for r in judge_quality(docs, piece_model).collect()}
    for i, text in enumerate(texts):
        assert rows[i][1:6] == plain_counts(text or ""), text
    assert [i for i, r in rows.items() if r.kept] == [0]
    assert [r.doc_id for r in keep_good_documents(docs, piece_model).collect()] == [0]


def test_limits_follow_the_documents_of_each_language(make_docs, prose, piece_model):
    """The noisy texts are made up for the test: fixed limits let them pass."""
    signs = ["$$$", "###", "%%%", "&&&"]
    noisy = {i: " ".join(word + signs[at % 4] for at, word in enumerate(prose(i, 300).split())) for i in (100, 101)}
    docs = make_docs([*((i, prose(i, 300)) for i in range(60)), *noisy.items()])
    for lang in ("en", "xx", None):
        kept = {r.doc_id for r in keep_good_documents(docs.withColumn("lang", F.lit(lang).cast("string")), piece_model).collect()}
        assert not kept & set(noisy) and len(kept) >= 57
    few = docs.where("doc_id >= 80 or doc_id < 5")
    assert keep_good_documents(few, piece_model).count() == 7


def test_attention_model_learns_from_document_labels(spark, make_docs, prose):
    """One noisy passage makes a long text bad; the labels do not say which."""
    rows, labels = [], []
    for i in range(400):
        good = i % 2
        noise = "" if good else " ".join(word + "$$$" for word in prose(i, 60).split())
        rows.append((i, f"{prose(i + 1000, 150)} {noise} {prose(i + 2000, 150)}"))
        labels.append((i, good))
    labels += [(None, 1), (3, None)]
    docs = make_docs([*rows, (1000, None), (None, "")])
    found = rate_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    held_out = [r for r in found if r.held_out and r.doc_id < 400]
    assert {r.doc_id for r in held_out} == {i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([r.predicted == r.doc_id % 2 for r in held_out]) > 0.95
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)


def test_without_labels_or_documents(spark, make_docs, prose):
    docs, labels = make_docs([(1, prose(1, 30)), (2, None)]), spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {(r.score, r.predicted) for r in rate_quality(docs, labels).collect()} == {(0.5, 1)}
    assert rate_quality(docs.where("false"), labels).count() == 0
