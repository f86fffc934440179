"""Schemas and key names shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The five fields of a delivered transaction record.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("merchant", T.StringType()),
    ]
)

# A delivered record together with the delivery it came in.
RAW_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

DAILY_KEY = ["customer_id", "transaction_date"]

# Daily totals as the transform produces them (double precision).
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("daily_total", T.DoubleType()),
    ]
)

# The keyed serving table: the key is never null and the total is a 32-bit float.
SERVING_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), nullable=False),
        T.StructField("transaction_date", T.DateType(), nullable=False),
        T.StructField("daily_total", T.FloatType()),
    ]
)

# Delivered CSV text, one row per line of a file.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CSV_HEADER = "transaction_id,customer_id,amount,timestamp,merchant"
