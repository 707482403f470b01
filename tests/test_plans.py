"""Plan shape: rules stay in the JVM, scans are pruned, alerts prune partitions."""

from txnscope.plans.common import silver_from_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_scan_reads_only_needed_columns(spark, small_dir):
    from txnscope.plans.kpi_jobs import platform_hourly_summary

    plan = _plan(platform_hourly_summary(spark, small_dir))
    assert "ReadSchema" in plan and "loaded_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_retrieval_has_no_pair_join_and_no_broadcast(spark, small_dir):
    from txnscope.plans.retrieval_jobs import explain_fraud_predictions

    plan = _plan(explain_fraud_predictions(spark, small_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan and "Broadcast" not in plan
    # The one exchange deals the slices.
    assert plan.count("Exchange") == 1 and "MapInArrow" in plan


def test_partitioned_tables_have_few_files(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from txnscope.plans.common import read_back, write_table

    silver = silver_from_records(spark, small_dir).repartition(8)
    write_table(silver, str(tmp_path / "silver"), partition_by=["transaction_date"])
    files = (read_back(spark, str(tmp_path / "silver"), silver).withColumn("file", F.input_file_name())
             .groupBy("transaction_date").agg(F.count_distinct("file").alias("files")))
    assert files.count() > 20 and files.agg(F.max("files")).first()[0] == 1
