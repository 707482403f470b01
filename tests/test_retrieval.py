"""Exact top-k retrieval against brute force, whatever the slices."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscope.operators import retrieval as R


def _tables(spark, n_req=40, n_pass=57, dim=8, seed=3):
    rng = np.random.default_rng(seed)
    def vec():
        return (rng.integers(-64, 65, size=dim) / 64.0).astype(np.float32).tolist()

    passages = [(i + 1, f"p{i + 1} ", vec()) for i in range(n_pass)]
    passages.append((n_pass + 1, "copy", passages[0][2]))
    passages.append((n_pass + 2, "nothing", None))
    requests = [(100 + i, vec()) for i in range(n_req)] + [(999, None)]
    p = spark.createDataFrame(passages, "passage_id long, text string, embedding array<float>")
    r = spark.createDataFrame(requests, "request_id long, query_vec array<float>")
    return r, p, passages, requests


def _brute(passages, requests, k=3):
    out = {}
    for rid, q in requests:
        if q is None:
            continue
        scored = [(float(np.dot(np.array(q, dtype=np.float64), np.array(e, dtype=np.float64))), pid, t)
                  for pid, t, e in passages if e is not None]
        scored.sort(key=lambda x: (-x[0], x[1]))
        out[rid] = [(pid, t, s) for s, pid, t in scored[:k]]
    return out


def test_top_k_matches_brute_force(spark):
    r, p, passages, requests = _tables(spark)
    got = {row.request_id: list(zip(row.top_passage_ids, row.top_texts, row.top_scores))
           for row in R.retrieve_top_k(r, p, k=3).collect()}
    assert got == _brute(passages, requests)


def test_small_slices_and_batches_give_the_same_answer(spark, monkeypatch):
    r, p, passages, requests = _tables(spark, n_pass=300)
    monkeypatch.setattr(R, "SLICE_REQUESTS", 3)
    batch_rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = R.retrieve_top_k(r.unionAll(r), p, k=3).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    got = {row.request_id: list(zip(row.top_passage_ids, row.top_texts, row.top_scores)) for row in rows}
    assert got == _brute(passages, requests)
    assert len(rows) == 2 * len(got)  # repeated requests are answered one by one


def test_few_or_no_passages(spark):
    r, p, _, _ = _tables(spark)
    assert [len(row.top_passage_ids) for row in R.retrieve_top_k(r, p.where("passage_id < 3")).collect()] == [2] * 40
    assert R.retrieve_top_k(r, p.where("false")).count() == 0 == R.retrieve_top_k(r.where("false"), p).count()


def test_confidence_and_sentences(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([50.0, 60.0, 70.0],), ([-3.0, -3.0, -3.0],)], "s array<double>")
    assert [r[0] for r in df.select(R.confidence(F.col("s"))).collect()] == pytest.approx([0.2, 1.0, -0.3])
    probs = spark.createDataFrame([(0.3, 25.0, "Coffee Shop"), (0.7, 1500.0, "SUSPICIOUS_STORE"),
                                   (0.71, 1e7, "x"), (0.85, 1500.0, None)], "p double, a double, m string")
    got = [(r[0], r[1]) for r in probs.select(R.risk_band(F.col("p")),
                                             R.explanation_sentence(F.col("p"), F.col("a"), F.col("m"))).collect()]
    assert got[0] == ("LOW", "LOW FRAUD RISK: Transaction appears normal. Amount of $25.0 from merchant "
                             "'Coffee Shop' has 30.0% fraud probability.")
    assert got[1][0] == "MODERATE" and got[2][0] == "HIGH"
    assert "Amount of $10000000.0 " in got[2][1] and got[2][1].endswith("71.0% fraud probability.")
    assert got[3][1] is None


def test_caller_supplied_encoder_runs_in_batches(spark):
    from txnscope.operators.embedding import encode_texts

    def _length_encoder():
        # A stand-in encoder for the test: text length and vowel count as a 2-d vector.
        import numpy

        def encode(texts):
            return numpy.array([[len(t), sum(ch in "aeiou" for ch in t)] for t in texts], dtype=numpy.float32)

        return encode

    df = spark.createDataFrame([(1, "fraud prediction"), (2, None), (3, "shop")], "id int, text string")
    got = {r.id: r.vec for r in encode_texts(df, "text", out_col="vec", encoder=_length_encoder).collect()}
    assert got[1] == [16.0, 6.0] and got[2] is None and got[3] == [4.0, 1.0]


def test_default_encoder_gives_unit_vectors(spark):
    from txnscope.operators.embedding import encode_texts

    df = spark.createDataFrame([(1, "Fraud prediction amount 12.5"), (2, "")], "id int, text string")
    got = {r.id: r.vec for r in encode_texts(df, "text", out_col="vec", dim=16).collect()}
    assert len(got[1]) == 16 and abs(sum(v * v for v in got[1]) - 1.0) < 1e-5


def test_number_text_matches_shortest_round_trip(spark):
    from txnscope.functions.text import percent_one_decimal, plain_decimal_text

    values = [25.0, 1500.0, 12.34, 1e7, 0.0001, -1e-05, 24691.55, 9999999.99, 8.646423821618422e17, 1e22]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_decimal_text(F.col("x"))).collect()]
    assert got[:8] == ["25.0", "1500.0", "12.34", "10000000.0", "0.0001", "-0.00001", "24691.55", "9999999.99"]
    assert got[8] == "864642382161842200.0" and got[9] == "10000000000000000000000.0"
    # Absurd probabilities still format instead of failing the query.
    huge = spark.createDataFrame([(1e20,), (0.4265,), (None,)], "p double").select(percent_one_decimal(F.col("p")))
    assert [r[0] for r in huge.collect()] == ["10000000000000000000000.0%", "42.6%", None]
