"""Starting checkpointed table sinks and running streams to completion."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder (and parents) so a stream can watch it before data lands."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def start_table_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    output_mode: str = "append",
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a table with its own checkpoint, so a restart neither
    loses nor repeats rows.  ``available_now`` processes what is there and
    stops (backfill); otherwise the stream runs on ``processing_time``."""
    writer = df.writeStream.format(fmt).outputMode(output_mode).option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def finish(query: StreamingQuery) -> list[dict]:
    """Wait for a stream to stop, re-raising its failure; returns its progress reports."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")
    return [_as_dict(p) for p in query.recentProgress]


def _as_dict(progress) -> dict:
    text = getattr(progress, "json", None)
    if isinstance(text, str):
        return json.loads(text)
    return json.loads(json.dumps(progress, default=str))


def dropped_by_watermark(progress: list[dict]) -> int:
    """Rows dropped as late by the stateful operators over the given progress reports."""
    total = 0
    for p in progress:
        for op in p.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total


def start_console_sink(df: DataFrame, output_mode: str = "append", truncate: bool = False,
                       rows: int = 20, available_now: bool = True) -> StreamingQuery:
    """Print each micro-batch on the driver's console (for alerts and debugging)."""
    writer = df.writeStream.format("console").outputMode(output_mode).option("truncate", str(truncate).lower()).option(
        "numRows", str(rows))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
