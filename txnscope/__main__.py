"""Run one job and store its result.

    spark-submit --py-files txnscope.zip txnscope/__main__.py risk_jobs.fraud_scoring_batch /data/payments /data/out/scored
    python -m txnscope kpi_jobs.gold_window_kpis /data/payments /data/out/gold --format csv

The job is ``<module>.<function>`` under ``txnscope.plans``; it reads the
tables under the input folder and its result is written (overwritten) to the
output path.
"""

from __future__ import annotations

import argparse
import importlib

from txnscope.session import default_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="txnscope", description="Run a txnscope job and store its result.")
    parser.add_argument("job", help="<module>.<function> under txnscope.plans, e.g. risk_jobs.fraud_scoring_batch")
    parser.add_argument("base_dir", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"txnscope.plans.{module_name}"), function_name)
    spark = default_session(f"txnscope {args.job}")
    result = job(spark, args.base_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
