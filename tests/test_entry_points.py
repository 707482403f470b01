"""The command-line runner and the KPI stream fan-out."""


def test_command_line_runner_writes_the_result(spark, small_dir, tmp_path):
    from txnscope.__main__ import main
    from txnscope.session import LARGE_DATA_SETTINGS

    before = {k: spark.conf.get(k, None) for k in LARGE_DATA_SETTINGS}
    out = str(tmp_path / "scored")
    try:
        main(["serving_jobs.heuristic_fraud_probability", small_dir, out])
    finally:
        # The runner reuses this session; put its settings back for later tests.
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    written = spark.read.parquet(out)
    assert written.count() == spark.read.parquet(f"{small_dir}/score_requests.parquet").count()
    assert written.columns == ["request_id", "transaction_id", "fraud_probability", "is_fraud", "model_version"]
