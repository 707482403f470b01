"""Table tests count planted violations exactly."""

import datetime as dt

from pyspark.sql import functions as F

from txnscope.operators.quality import freshness_check, relationship_check, uniqueness_check


def test_uniqueness_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "d"), (3, None)],
                               "k int, v string")
    r = uniqueness_check("t.k", df, ["k"]).first()
    assert (r.rows, r.null_keys, r.duplicate_keys, r.extra_rows, r.passed) == (7, 2, 1, 2, False)
    r = uniqueness_check("t.kv", df, ["k", "v"]).first()
    assert (r.null_keys, r.duplicate_keys, r.extra_rows) == (3, 1, 2)


def test_relationship_counts(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (5,), (5,), (6,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k int")
    r = relationship_check("c -> p", child, "k", parent, "k").first()
    assert (r.child_rows, r.orphan_rows, r.orphan_keys, r.passed) == (6, 3, 2, False)


def test_freshness(spark):
    t = spark.createDataFrame([(dt.datetime(2025, 6, 1, 0, 0),), (dt.datetime(2025, 6, 2, 0, 0),)], "ts timestamp")
    as_of = F.lit(dt.datetime(2025, 6, 3, 6, 0)).cast("timestamp")
    r = freshness_check("t.ts", t, "ts", as_of, 24).first()
    assert (r.age_hours, r.passed, r.violations) == (30.0, False, 1)
    r = freshness_check("t.ts", t, "ts", as_of, 48).first()
    assert (r.passed, r.violations) == (True, 0)
    empty = t.where("false")
    r = freshness_check("t.ts", empty, "ts", as_of, 24).first()
    assert r.latest is None and r.passed is False


def test_layer_audit_reports_a_missing_table(spark, tmp_path):
    from txnscope.operators.quality import audit_layer

    r = audit_layer(spark, "gold", str(tmp_path / "absent"), "window_end").first()
    assert (r.layer, r.exists, r.row_count, r.file_count, r.latest_event_time) == ("gold", False, 0, 0, None)


def test_layer_audit_counts_rows_and_files(spark, tmp_path):
    from txnscope.operators.quality import audit_layer

    path = str(tmp_path / "t")
    spark.range(0, 10).selectExpr("id", "timestamp_seconds(id) AS t").repartition(3).write.parquet(path)
    r = audit_layer(spark, "silver", path, "t").first()
    assert r.exists and r.row_count == 10 and r.file_count == 3
