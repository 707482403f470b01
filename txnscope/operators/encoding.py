"""Keyed JSON encoding of payment rows for publishing to the payments topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.schemas import PAYMENT_COLUMNS


def encode_keyed_messages(payments: DataFrame) -> DataFrame:
    """(key, value) binary pairs: the user id as UTF-8 decimal text and the
    nine payment fields as one UTF-8 JSON object.  Null fields are omitted,
    which decodes back to null.
    """
    return payments.select(
        F.encode(F.col("user_id").cast("string"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*[F.col(c) for c in PAYMENT_COLUMNS])), "UTF-8").alias("value"),
    )


def publish_messages(messages: DataFrame, path: str | None = None, kafka_options: dict[str, str] | None = None) -> None:
    """Write (key, value) messages to a Kafka topic (``kafka_options`` with
    bootstrap servers and ``topic``) or append them to a file sink at ``path``."""
    if kafka_options:
        writer = messages.select("key", "value").write.format("kafka")
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
    elif path:
        messages.select("key", "value").write.mode("append").parquet(path)
    else:
        raise ValueError("give a path or Kafka options")
