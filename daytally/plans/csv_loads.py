"""Loading folders of delivered CSV files one after another, each exactly once.

Every folder is one delivery. Its parsed lines are appended to the raw table and the others to the
quarantine table; then the daily totals over everything so far are stored as a new version and
upserted into the serving table. Appended rows record the folder they belong to, and a finished load leaves
a mark, so a load that was stopped goes on where it left off, and a folder that was loaded before changes
nothing.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daytally.operators.aggregates import daily_totals
from daytally.operators.dedup import keep_one
from daytally.operators.validate import keep_positive
from daytally.plans.loads import load_table, tables_under
from daytally.schemas import DAILY_KEY, SERVING_SCHEMA
from daytally.sources import csvfiles, fs, serving, snapshots

#: Parsed lines with the number of the delivery they came in.
DELIVERED_SCHEMA = T.StructType([*csvfiles.PARSED_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


def _folders(spark: SparkSession, table: str) -> list[str]:
    """Delivery folders whose rows a table holds, in the order of their loads."""
    records = [snapshots.commit_record(spark, table, v) for v in snapshots.versions(spark, table)]
    return [r.metadata["folder"] for r in records if "folder" in r.metadata]


def append_csv_folder(spark: SparkSession, folder: str, raw_table: str, quarantine_table: str) -> None:
    """Append the CSV files under ``folder`` to the raw table, unless it holds them already."""
    earlier = _folders(spark, raw_table)
    if folder in earlier:
        return
    written = f"{raw_table.rstrip('/')}/data/{uuid.uuid4().hex}"
    lines = csvfiles.parse_lines(csvfiles.read_lines(spark, folder))
    counts = csvfiles.write_split(lines, written, batch_id=len(earlier))
    parts = [(quarantine_table, "rejected", csvfiles.REJECTED_SCHEMA), (raw_table, "parsed", DELIVERED_SCHEMA)]
    for table, outcome, schema in parts:
        if folder not in _folders(spark, table):
            metadata = {"stage": "append", "folder": folder}
            snapshots.commit_folder(
                spark, table, f"{written}/outcome={outcome}", schema, counts[outcome], metadata=metadata, append=True
            )


def load_csv_folder(spark: SparkSession, folder: str, root: str, initial_serving: DataFrame | None = None) -> DataFrame:
    """Load the header CSV files under ``folder`` into the tables under ``root``; return the serving table.

    Of the copies of a transaction id, the latest delivery's counts, then the latest time, the greatest
    amount and the greatest customer id. The serving table is created on first use, from
    ``initial_serving`` when given.
    """
    folder = folder.rstrip("/")
    t = tables_under(root)
    serving.create_table(spark, t["serving"], SERVING_SCHEMA, DAILY_KEY, initial=initial_serving)
    loaded = f"{root.rstrip('/')}/loaded/{hashlib.sha256(folder.encode()).hexdigest()}"
    if not fs.exists(spark, loaded):
        append_csv_folder(spark, folder, t["raw"], t["quarantine"])
        raw = snapshots.read_snapshot(spark, t["raw"]).drop("file_name", "line_no", "merchant")
        kept = keep_positive(keep_one(raw, ["transaction_id"], prefer=["batch_id", "timestamp", "amount", "customer_id"]))
        metadata = {"stage": "transform", "folder": folder}
        snapshots.write_snapshot(daily_totals(kept), t["daily"], metadata=metadata)
        load_table(spark, t["daily"], t["serving"], t["rejects"])
        fs.mkdirs(spark, loaded)
    return serving.read_table(spark, t["serving"])
