"""Declared schemas for the payment record, the message envelope and the landed tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of one payment record as producers send it.  Event time
# stays text here; it is parsed when rows are cleaned.
PAYMENT_FIELDS = [
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("device_id", T.StringType()),
]
PAYMENT_SCHEMA = T.StructType(PAYMENT_FIELDS)
PAYMENT_COLUMNS = [f.name for f in PAYMENT_FIELDS]

# Envelope of a landed topic record (key and value are raw bytes).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Raw payment relation as loaded into the warehouse.
TXN_RECORD_SCHEMA = T.StructType(PAYMENT_FIELDS + [T.StructField("loaded_at", T.TimestampType())])

# Model training extract: eight features and the label.
FEATURE_COLUMNS = [
    "amount",
    "transaction_hour",
    "is_weekend",
    "is_high_value",
    "fraud_score",
    "payment_method_code",
    "user_tx_count",
    "device_age_days",
]
LABEL_COLUMN = "is_fraud"
FEATURE_ROW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [
        T.StructField(
            name,
            T.DoubleType() if name in ("amount", "fraud_score", "device_age_days") else T.IntegerType(),
        )
        for name in FEATURE_COLUMNS
    ]
    + [T.StructField(LABEL_COLUMN, T.IntegerType())]
)

BRONZE_COLUMNS = (
    ["kafka_key"]
    + PAYMENT_COLUMNS
    + ["topic", "partition", "offset", "kafka_timestamp", "processing_time", "processing_date"]
)

SILVER_COLUMNS = [
    "transaction_id",
    "user_id",
    "amount",
    "amount_category",
    "is_high_value",
    "merchant",
    "payment_method",
    "location",
    "city",
    "country",
    "device_id",
    "is_fraud",
    "timestamp_parsed",
    "transaction_date",
    "transaction_hour",
    "transaction_day_of_week",
    "is_weekend",
    "processing_time",
    "processing_date",
]
