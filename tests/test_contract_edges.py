"""Inputs at the edge of what the decoders, sketches and retrieval accept."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from txnscope.functions.parsing import decode_payment, parse_event_time
from txnscope.operators.kpis import distinct_count
from txnscope.operators.retrieval import retrieve_top_k
from txnscope.session import checkpoint_root


@pytest.mark.parametrize("text, amount", [
    ('{"user_id": 1, "amount": 2.5}', 2.5),
    ('{"user_id": 1, "amount": 2.5} ', 2.5),
    ('{"user_id": 1, "amount": 2.5} junk', None),  # text after the object
    ('{"amount": 2.5}{"amount": 3.5}', None),
    ('{"amount": 2.5},{"amount": 3.5}', None),
    ("{'amount': 2.5}", None),
    ('{"amount": "NaN"}', None),
    ('{"amount": "Infinity"}', None),
    ('[{"amount": 2.5}]', None),
    ('{"amount": 2.5}] junk', None),
    ('{"amount": 2.5}]', None),
    ('{"amount": 2.5}}] junk', None),
    ('{"amount": 2.5, "tags": ["a]", []]}', 2.5),
])
def test_only_one_strict_json_object_is_decoded(spark, text, amount):
    row = spark.createDataFrame([(text,)], "t string").select(decode_payment(F.col("t")).alias("r")).first()
    assert (row.r and row.r.amount) == amount


def test_sketches_count_the_empty_text(spark):
    rows = spark.createDataFrame([("",), (None,)], "v string")
    assert rows.agg(distinct_count("v", "approx")).first()[0] == 1


def test_vectors_of_another_length_are_an_error(spark):
    passages = spark.createDataFrame([(1, "a", [1.0]), (2, "b", [1.0, 2.0])], "passage_id long, text string, embedding array<float>")
    requests = spark.createDataFrame([(1, [1.0, 2.0])], "request_id long, query_vec array<float>")
    with pytest.raises(Exception, match="values instead of"):
        retrieve_top_k(requests, passages).collect()


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getConf=lambda: {}, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context))


@pytest.mark.parametrize("text, hour", [
    ("2025-06-03T10:11:12.5Z", 10), ("2025-06-03 10:11:12", 10), ("2025-06-03T10:11:12\n", None),
    ("2025-02-30T10:11:12", None), ("2025-06-03T24:00:00", None), ("2025-06-03T10:11", None),
])
def test_event_times_have_one_form(spark, text, hour):
    assert spark.createDataFrame([(text,)], "t string").select(F.hour(parse_event_time(F.col("t")))).first()[0] == hour
