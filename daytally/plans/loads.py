"""The ingest, transform and load jobs, and the jobs built from them.

Stages exchange data only through stored, versioned tables under a root folder::

    <root>/raw          typed transaction rows (ingest output)
    <root>/quarantine   delivered lines that did not parse, with the reason
    <root>/daily        daily customer totals (transform output)
    <root>/serving      the keyed serving table
    <root>/rejects      totals with a null key, which the serving table refuses
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators import aggregates as agg
from daytally.operators.dedup import latest_event
from daytally.operators.validate import keep_positive
from daytally.plans.sql import with_kept
from daytally.schemas import DAILY_KEY, RAW_SCHEMA, SERVING_SCHEMA
from daytally.session import new_workspace
from daytally.sources import csvfiles, fs, serving, snapshots
from daytally.sources.tables import read_lines, read_raw, read_served


def tables_under(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {name: f"{root}/{name}" for name in ("raw", "quarantine", "daily", "serving", "rejects")}


def ingest_lines(spark: SparkSession, lines: DataFrame, raw_table: str, quarantine_table: str) -> int:
    """Parse delivered CSV lines into a new overwrite version of the raw table.

    Each line is parsed once: one write splits parsed and rejected lines into two folders,
    which are then published as a version of the raw table and of the quarantine table (file,
    line number, text and reason). Returns the raw table's version.
    """
    folder = f"{raw_table.rstrip('/')}/data/{uuid.uuid4().hex}"
    counts = csvfiles.write_split(csvfiles.parse_lines(lines), folder)
    snapshots.commit_folder(
        spark,
        quarantine_table,
        f"{folder}/outcome=rejected",
        csvfiles.REJECTED_SCHEMA,
        counts["rejected"],
        metadata={"stage": "ingest"},
    )
    return snapshots.commit_folder(
        spark, raw_table, f"{folder}/outcome=parsed", csvfiles.PARSED_SCHEMA, counts["parsed"], metadata={"stage": "ingest"}
    )


def adopt_rows(spark: SparkSession, stored: str, raw_table: str) -> int:
    """Publish typed transaction rows as a new version of the raw table, without copying them.

    ``stored`` is the Parquet file or folder that holds them; it must stay as it is.
    """
    rows = spark.read.parquet(stored).count()
    return snapshots.commit_folder(spark, raw_table, stored, RAW_SCHEMA, rows, metadata={"stage": "ingest"})


def transform_table(
    spark: SparkSession,
    raw_table: str,
    daily_table: str,
    survivor: str = "latest_delivery",
    tz: str = "UTC",
    metadata: dict | None = None,
    before_commit=None,
) -> int:
    """Read the latest raw version, compute daily totals and store them as a new version.

    ``survivor`` picks which copy of a transaction id counts: 'latest_delivery' (highest
    batch_id, then greatest amount) for delivered rows, or 'latest_event' (latest timestamp,
    then greatest amount) for rows parsed from files, which carry no delivery id.
    """
    raw = snapshots.read_snapshot(spark, raw_table)
    if survivor == "latest_delivery":
        daily = agg.transform(raw, tz=tz)
    elif survivor == "latest_event":
        daily = agg.daily_totals(keep_positive(latest_event(raw)), tz=tz)
    else:
        raise ValueError(f"unknown survivor rule {survivor!r}")
    meta = {"stage": "transform"}
    meta.update(metadata or {})
    return snapshots.write_snapshot(daily, daily_table, mode="overwrite", metadata=meta, before_commit=before_commit)


def load_table(spark: SparkSession, daily_table: str, serving_table: str, rejects_table: str) -> serving.LoadResult:
    """Upsert the latest daily totals into the serving table; null keys go to the rejects table."""
    return serving.upsert(spark, serving_table, snapshots.read_snapshot(spark, daily_table), rejects=rejects_table)


def run_pipeline(
    spark: SparkSession, lines: DataFrame, root: str, initial_serving: DataFrame | None = None
) -> DataFrame:
    """Ingest delivered CSV lines, transform them and load the totals, with stored tables between.

    The serving table under ``root`` is created on first use, from ``initial_serving`` when
    given. Returns the serving table after the load.
    """
    t = tables_under(root)
    serving.create_table(spark, t["serving"], SERVING_SCHEMA, DAILY_KEY, initial=initial_serving)
    ingest_lines(spark, lines, t["raw"], t["quarantine"])
    transform_table(spark, t["raw"], t["daily"], survivor="latest_event")
    load_table(spark, t["daily"], t["serving"], t["rejects"])
    return serving.read_table(spark, t["serving"])


def _load_txn_raw(spark: SparkSession, tables: str, root: str) -> dict[str, str]:
    """Take txn_raw as the raw table, transform it and create the serving table from served_totals."""
    t = tables_under(root)
    serving.create_table(spark, t["serving"], SERVING_SCHEMA, DAILY_KEY, initial=read_served(spark, tables))
    adopt_rows(spark, f"{tables}/txn_raw.parquet", t["raw"])
    transform_table(spark, t["raw"], t["daily"])
    return t


def raw_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Parse txn_lines into a new raw table version and quarantine what does not parse."""
    t = tables_under(new_workspace(spark, "raw_csv_ingest"))
    ingest_lines(spark, read_lines(spark, tables), t["raw"], t["quarantine"])
    return snapshots.read_snapshot(spark, t["raw"])


def daily_totals_transform(spark: SparkSession, tables: str) -> DataFrame:
    """Take txn_raw as the raw table, then write its daily totals as a new version."""
    t = tables_under(new_workspace(spark, "daily_totals_transform"))
    adopt_rows(spark, f"{tables}/txn_raw.parquet", t["raw"])
    transform_table(spark, t["raw"], t["daily"])
    return snapshots.read_snapshot(spark, t["daily"])


def serving_table_create(spark: SparkSession, tables: str) -> DataFrame:
    """Create the serving table holding served_totals; a second create leaves it untouched."""
    table = f"{new_workspace(spark, 'serving_table_create')}/keyspace/daily_totals"
    serving.create_table(spark, table, SERVING_SCHEMA, DAILY_KEY, initial=read_served(spark, tables))
    serving.create_table(spark, table, SERVING_SCHEMA, DAILY_KEY)
    return serving.read_table(spark, table)


def serving_upsert_load(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the daily totals of txn_raw into a serving table holding served_totals."""
    t = _load_txn_raw(spark, tables, new_workspace(spark, "serving_upsert_load"))
    load_table(spark, t["daily"], t["serving"], t["rejects"])
    return serving.read_table(spark, t["serving"])


def serving_days_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the days of served_totals that txn_raw covers, so that stale totals disappear."""
    t = _load_txn_raw(spark, tables, new_workspace(spark, "serving_days_rebuild"))
    serving.rebuild_days(spark, t["serving"], snapshots.read_snapshot(spark, t["daily"]))
    return serving.read_table(spark, t["serving"])


def load_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Label every key of the serving table inserted, updated, unchanged or removed by a load."""
    t = _load_txn_raw(spark, tables, new_workspace(spark, "load_diff"))
    loaded = load_table(spark, t["daily"], t["serving"], t["rejects"])
    return serving.changes(spark, t["serving"], loaded.version - 1)


def rerun_idempotence(spark: SparkSession, tables: str) -> DataFrame:
    """Run the load twice on the same input; every key must come out 'unchanged'."""
    t = _load_txn_raw(spark, tables, new_workspace(spark, "rerun_idempotence"))
    first = load_table(spark, t["daily"], t["serving"], t["rejects"])
    adopt_rows(spark, f"{tables}/txn_raw.parquet", t["raw"])
    transform_table(spark, t["raw"], t["daily"])
    load_table(spark, t["daily"], t["serving"], t["rejects"])
    diff = serving.changes(spark, t["serving"], first.version)
    return diff.select(*DAILY_KEY, F.col("after_total").alias("daily_total"), "status")


def export_by_date(table: DataFrame, folder: str) -> None:
    """Write serving rows as Parquet with one folder per transaction date, in place of what ``folder`` held.

    Rows are sorted by customer within each written file.
    """
    spark = table.sparkSession
    # Range partitioning gives each task a contiguous (date, customer) range: a few files per
    # date folder, each sorted by customer, instead of one file per task and date.
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["transaction_date", "customer_id"]
    written = f"{folder.rstrip('/')}.{uuid.uuid4().hex}"
    ranges = table.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranges.write.partitionBy("transaction_date").parquet(written)
    fs.replace_folder(spark, written, folder)


def serving_export_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the serving table after a load as Parquet with one folder per transaction date."""
    root = new_workspace(spark, "serving_export_by_date")
    t = _load_txn_raw(spark, tables, root)
    load_table(spark, t["daily"], t["serving"], t["rejects"])
    export_by_date(serving.read_table(spark, t["serving"]), f"{root}/export")
    return spark.read.schema(SERVING_SCHEMA).parquet(f"{root}/export").select(SERVING_SCHEMA.names)


def csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export txn_raw as header CSV and read it back with the seven-column schema."""
    folder = f"{new_workspace(spark, 'csv_export')}/export"
    csvfiles.write_csv(read_raw(spark, tables), folder)
    return csvfiles.read_export(spark, folder, RAW_SCHEMA)


def csv_inferred_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Write the delivered lines back as files and read them with inferred column types."""
    folder = f"{new_workspace(spark, 'csv_inferred_scan')}/landing"
    csvfiles.stage_lines_as_files(read_lines(spark, tables), folder)
    return csvfiles.read_csv(spark, folder)


def end_to_end_run(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest txn_lines, transform and load onto a serving table holding served_totals."""
    root = new_workspace(spark, "end_to_end_run")
    return run_pipeline(spark, read_lines(spark, tables), root, initial_serving=read_served(spark, tables))


DAILY_TOTALS_TRANSFORM_SQL = with_kept("SELECT customer_id, transaction_date, daily_total FROM daily")

SERVING_TABLE_CREATE_SQL = "SELECT customer_id, transaction_date, daily_total FROM served_totals"

# The serving table after upserting the daily totals of txn_raw onto served_totals.
_UPSERTED = """
upserted AS (
  SELECT coalesce(i.customer_id, s.customer_id) AS customer_id,
         coalesce(i.transaction_date, s.transaction_date) AS transaction_date,
         CASE WHEN i.customer_id IS NOT NULL THEN i.daily_total ELSE s.daily_total END AS daily_total,
         s.customer_id IS NOT NULL AS in_before, i.customer_id IS NOT NULL AS in_incoming,
         s.daily_total AS before_total
  FROM served_totals s FULL JOIN (
    SELECT customer_id, transaction_date, CAST(daily_total AS FLOAT) AS daily_total FROM daily
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
  ) i ON s.customer_id = i.customer_id AND s.transaction_date = i.transaction_date
)
"""

SERVING_UPSERT_LOAD_SQL = with_kept(
    "WITH " + _UPSERTED.strip() + "\nSELECT customer_id, transaction_date, daily_total FROM upserted"
)

SERVING_DAYS_REBUILD_SQL = with_kept(
    """
SELECT customer_id, transaction_date, CAST(daily_total AS FLOAT) AS daily_total FROM daily
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
UNION ALL
SELECT customer_id, transaction_date, daily_total FROM served_totals
WHERE transaction_date NOT IN (
  SELECT transaction_date FROM daily WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)
"""
)

SERVING_EXPORT_BY_DATE_SQL = SERVING_UPSERT_LOAD_SQL

RERUN_IDEMPOTENCE_SQL = with_kept(
    "WITH " + _UPSERTED.strip() + "\nSELECT customer_id, transaction_date, daily_total, 'unchanged' AS status FROM upserted"
)

LOAD_DIFF_SQL = with_kept(
    "WITH "
    + _UPSERTED.strip()
    + """
SELECT customer_id, transaction_date,
       CASE WHEN NOT in_before THEN 'inserted'
            WHEN before_total IS NOT DISTINCT FROM daily_total THEN 'unchanged'
            ELSE 'updated' END AS status,
       before_total, daily_total AS after_total
FROM upserted
"""
)

CSV_EXPORT_SQL = "SELECT * FROM txn_raw"
