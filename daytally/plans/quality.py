"""Data-quality reports on deliveries as they arrive."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from daytally.functions.amounts import is_valid_amount
from daytally.functions.ids import is_canonical_customer_id, is_canonical_transaction_id
from daytally.operators import aggregates as agg
from daytally.operators.validate import quarantine_invalid
from daytally.schemas import RAW_COLUMNS
from daytally.sources import csvfiles
from daytally.sources.tables import read_lines, read_raw


def delivery_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivery: rows, distinct rows and ids, null keys, invalid amounts, valid total.

    Identical rows are collapsed first (combined per partition before the shuffle), then
    counted per (delivery, id), then per delivery, so no step needs a distinct aggregate over
    raw rows.
    """
    raw = read_raw(spark, tables)
    valid = is_valid_amount(F.col("amount"))
    exact = raw.groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(valid, F.col("amount"))).alias("valid_sum"),
    )
    per_id = exact.groupBy("batch_id", "transaction_id").agg(
        F.max("received_at").alias("received_at"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("customer_id").isNull(), F.col("n")).otherwise(0)).alias("null_customer_rows"),
        F.sum(F.when(F.col("timestamp").isNull(), F.col("n")).otherwise(0)).alias("null_time_rows"),
        F.sum(F.when(~is_valid_amount(F.col("amount")), F.col("n")).otherwise(0)).alias("invalid_amount_rows"),
        F.sum("valid_sum").alias("valid_sum"),
    )
    return per_id.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"),
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count("transaction_id").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("transaction_id").isNull(), F.col("rows"))), F.lit(0)).alias("null_id_rows"),
        F.sum("null_customer_rows").alias("null_customer_rows"),
        F.sum("null_time_rows").alias("null_time_rows"),
        F.sum("invalid_amount_rows").alias("invalid_amount_rows"),
        F.sum("valid_sum").alias("valid_amount_total"),
    )


DELIVERY_RECONCILIATION_SQL = """
SELECT batch_id, max(received_at) AS received_at, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_raw d WHERE d.batch_id = t.batch_id)) AS distinct_rows,
       count(DISTINCT transaction_id) AS distinct_ids,
       count(*) FILTER (WHERE transaction_id IS NULL) AS null_id_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_rows,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_time_rows,
       count(*) FILTER (WHERE amount IS NULL OR amount <= 0) AS invalid_amount_rows,
       sum(amount) FILTER (WHERE amount > 0) AS valid_amount_total
FROM txn_raw t GROUP BY batch_id
"""


def duplicate_transactions_report(spark: SparkSession, tables: str) -> DataFrame:
    """Transaction ids delivered more than once: copies, versions, conflicts and delivery range."""
    raw = read_raw(spark, tables).where(F.col("transaction_id").isNotNull())
    version_cols = ["customer_id", "amount", "timestamp", "merchant"]
    per_version = raw.groupBy("transaction_id", *version_cols, "batch_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_version.groupBy("transaction_id").agg(
        F.sum("n").alias("copies"),
        F.count_distinct(F.struct(*version_cols)).alias("versions"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count_distinct("batch_id").alias("deliveries"),
    )
    return out.where(F.col("copies") >= 2).select(
        "transaction_id",
        "copies",
        "versions",
        (F.col("versions") > 1).alias("conflicting"),
        "first_batch",
        "last_batch",
        "deliveries",
    )


DUPLICATE_TRANSACTIONS_REPORT_SQL = """
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT (customer_id, amount, "timestamp", merchant)) AS versions,
       count(DISTINCT (customer_id, amount, "timestamp", merchant)) > 1 AS conflicting,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(DISTINCT batch_id) AS deliveries
FROM txn_raw WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2
"""


def invalid_amount_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows whose amount fails validation, with the reason, before deduplication."""
    return quarantine_invalid(read_raw(spark, tables))


INVALID_AMOUNT_QUARANTINE_SQL = """
SELECT *, CASE WHEN amount IS NULL THEN 'null' WHEN amount = 0 THEN 'zero' ELSE 'negative' END AS reason
FROM txn_raw WHERE amount IS NULL OR amount <= 0
"""


def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivery: rows without a time, with a time after arrival, arriving over a day late."""
    raw = read_raw(spark, tables)
    no_time = F.col("timestamp").isNull()
    future = F.col("timestamp") > F.col("received_at")
    lateness_us = F.unix_micros("received_at") - F.unix_micros("timestamp")
    late = ~no_time & ~future & (lateness_us > F.lit(86_400_000_000))
    out = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(no_time).alias("no_time"),
        F.count_if(F.coalesce(future, F.lit(False))).alias("future"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.max(F.when(~no_time & ~future, F.floor(lateness_us / F.lit(1_000_000)))).cast("bigint").alias(
            "max_lateness_seconds"
        ),
    )
    return out.select(
        "batch_id",
        "rows",
        "no_time",
        "future",
        "late",
        (F.col("rows") - F.col("no_time") - F.col("future") - F.col("late")).alias("on_time"),
        "max_lateness_seconds",
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT batch_id, count(*) AS rows,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS no_time,
       count(*) FILTER (WHERE "timestamp" > received_at) AS future,
       count(*) FILTER (WHERE "timestamp" <= received_at AND received_at > "timestamp" + INTERVAL 24 HOUR) AS late,
       count(*) - count(*) FILTER (WHERE "timestamp" IS NULL) - count(*) FILTER (WHERE "timestamp" > received_at)
         - count(*) FILTER (WHERE "timestamp" <= received_at AND received_at > "timestamp" + INTERVAL 24 HOUR) AS on_time,
       max(CAST(floor((epoch_us(received_at) - epoch_us("timestamp")) / 1000000) AS BIGINT))
         FILTER (WHERE "timestamp" <= received_at) AS max_lateness_seconds
FROM txn_raw GROUP BY batch_id
"""


def id_format_check(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows whose transaction or customer id is missing or not canonical."""
    raw = read_raw(spark, tables)
    bad_t = ~is_canonical_transaction_id(F.col("transaction_id"))
    bad_c = ~is_canonical_customer_id(F.col("customer_id"))
    return raw.where(bad_t | bad_c).select(
        "transaction_id", "customer_id", "batch_id", bad_t.alias("bad_transaction_id"), bad_c.alias("bad_customer_id")
    )


ID_FORMAT_CHECK_SQL = """
SELECT transaction_id, customer_id, batch_id,
       coalesce(NOT regexp_full_match(transaction_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}'), true) AS bad_transaction_id,
       coalesce(NOT regexp_full_match(customer_id, 'C[0-9]+'), true) AS bad_customer_id
FROM txn_raw
WHERE coalesce(NOT regexp_full_match(transaction_id, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}'), true)
   OR coalesce(NOT regexp_full_match(customer_id, 'C[0-9]+'), true)
"""


def merchant_normalizer():
    """A vectorised UDF: Unicode NFC, surrounding white space removed, upper case."""

    def normalize(s: pd.Series) -> pd.Series:
        import unicodedata

        return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().upper())

    return pandas_udf(normalize, "string")


def merchant_variants_report(spark: SparkSession, tables: str) -> DataFrame:
    """Merchant codes spelled in several ways that agree after normalisation.

    Rows are first counted per exact spelling, so the Python normaliser runs once per
    distinct spelling rather than once per row.
    """
    raw = read_raw(spark, tables)
    spellings = raw.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(F.count(F.lit(1)).alias("n"))
    normalized = spellings.withColumn("normalized", merchant_normalizer()(F.col("merchant")))
    out = normalized.groupBy("normalized").agg(
        F.array_sort(F.collect_list("merchant")).alias("variants"), F.sum("n").alias("rows")
    )
    return out.where(F.size("variants") >= 2)


MERCHANT_VARIANTS_REPORT_SQL = """
SELECT upper(trim(nfc_normalize(merchant))) AS normalized,
       list_sort(list(DISTINCT merchant)) AS variants, count(*) AS rows
FROM txn_raw WHERE merchant IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT merchant) >= 2
"""


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and, per column, null count, minimum and maximum over all raw rows."""
    return agg.column_stats(read_raw(spark, tables))


def _profile_sql() -> str:
    parts = ["count(*) AS rows"]
    for c in RAW_COLUMNS:
        q = f'"{c}"'
        parts += [f"count(*) FILTER (WHERE {q} IS NULL) AS {c}_nulls", f"min({q}) AS {c}_min", f"max({q}) AS {c}_max"]
    return "SELECT " + ",\n       ".join(parts) + "\nFROM txn_raw"


COLUMN_PROFILE_SQL = _profile_sql()


def csv_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered CSV file: header check, line endings, blank, parsed and rejected lines."""
    return csvfiles.file_report(csvfiles.parse_lines(read_lines(spark, tables)))
