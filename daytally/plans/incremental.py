"""Delivery-by-delivery loading that can be stopped and resumed.

Each delivery is one load. It adds to each of two append-only Parquet tables: its rows to the raw history, and
to the changes the daily totals that it altered, as they are after it. A key's current total is the latest of its
changes; an earlier state is the latest up to an earlier load. Deliveries that wait together are written together,
each under the number of its own load, so that a long backlog takes as many Spark jobs as one delivery. ::

    <root>/served/write=<id>    the serving table as it was before the first load
    <root>/raw/write=<id>       rows of the deliveries written together
    <root>/changes/write=<id>   daily totals altered by each of them
    <root>/loads/<number>       one record for each finished load: its number, delivery and write id

What a load has written becomes visible when its record is added to ``loads``, its last step. A stop at any
point before leaves nothing that readers see, and running the job again with the same arguments ends exactly
where an uninterrupted run ends. A delivery that arrives after a later one is loaded when it comes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytally.operators.refresh import PARTS, changed_totals, latest_totals, total
from daytally.plans.sql import KEPT_CTE
from daytally.schemas import DAILY_KEY, DAILY_SCHEMA, RAW_SCHEMA, SERVING_SCHEMA
from daytally.session import new_workspace
from daytally.sources import fs
from daytally.sources.serving import conform
from daytally.sources.tables import read_raw, read_served

Step = Callable[[str], None]

LOADS = "load long, batch_id long, write string"
CHANGES_SCHEMA = T.StructType(
    [*DAILY_SCHEMA.fields, T.StructField("load", T.LongType()), *[T.StructField(part, kind) for part, kind in PARTS.items()]]
)


class StopRequested(RuntimeError):
    """Raised by a step callback to stop the job at that point."""


def finished_loads(spark: SparkSession, root: str) -> list[Row]:
    """(load, batch_id, write) of every finished load in order; load 0 is the serving table's first state."""
    if not fs.exists(spark, f"{root}/loads"):
        return []
    return sorted(spark.read.schema(LOADS).json(f"{root}/loads").collect())


def _finish(spark: SparkSession, root: str, load: int, batch_id: int | None, write: str) -> Row:
    row, name = Row(load=load, batch_id=batch_id, write=write), f"{load:012d}"
    fs.mkdirs(spark, f"{root}/loads")
    if not fs.write_new_file(spark, f"{root}/loads/.{write}-{name}", f"{root}/loads/{name}", json.dumps(row.asDict())):
        raise RuntimeError(f"load {load} of {root} was finished by another writer")
    return row


def read_loads(spark: SparkSession, root: str, table: str, schema: T.StructType, loads: list[Row]) -> DataFrame:
    """What the given loads wrote to 'raw', 'changes' or 'served'."""
    if not loads or not fs.exists(spark, f"{root}/{table}"):
        return spark.createDataFrame([], schema)
    kinds = {**{f.name: f.dataType for f in schema.fields}, "load": T.LongType(), "write": T.StringType()}
    stored = spark.read.schema(T.StructType([T.StructField(*column) for column in kinds.items()])).parquet(f"{root}/{table}")
    # A write that was stopped also holds loads that never finished. Parquet skips files by the range of numbers.
    numbers = [row["load"] for row in loads]
    within = F.col("write").isin(list({row["write"] for row in loads})) & F.col("load").between(min(numbers), max(numbers))
    finished = F.concat_ws(" ", "write", "load").isin([f"{row['write']} {row['load']}" for row in loads])
    return stored.filter(within & finished).select(*schema.fieldNames())


def daily_totals(spark: SparkSession, root: str, until: int | None = None) -> DataFrame:
    """Daily totals over all finished loads, or over those up to load ``until``."""
    loads = [row for row in finished_loads(spark, root) if until is None or row["load"] <= until]
    changes = read_loads(spark, root, "changes", CHANGES_SCHEMA, loads)
    return latest_totals(changes).filter("n > 0").select(*DAILY_KEY, total().alias("daily_total"))


def serving_table(spark: SparkSession, root: str, loads: list[Row] | None = None) -> DataFrame:
    """The serving table: each key's last total, or its first state if no load has had a total for it.

    Totals with a null key are not served. ``loads`` are the finished loads, if they have been read already.
    """
    loads = loads or finished_loads(spark, root)
    changes = read_loads(spark, root, "changes", CHANGES_SCHEMA, loads).filter("n > 0").dropna(subset=DAILY_KEY)
    first = read_loads(spark, root, "served", SERVING_SCHEMA, loads).withColumn("load", F.lit(0).cast("long"))
    rows = conform(changes, T.StructType([*SERVING_SCHEMA.fields, CHANGES_SCHEMA["load"]])).unionByName(first)
    last = rows.groupBy(*DAILY_KEY).agg(F.max(F.struct("load", "daily_total")).alias("last"))
    return last.select(*DAILY_KEY, F.col("last.daily_total").alias("daily_total"))


def load_deliveries(
    spark: SparkSession, root: str, loads: list[Row], deliveries: DataFrame, batch_ids: list[int], step: Step
) -> list[Row]:
    """Add the deliveries ``batch_ids``, one load each in this order, to all tables under ``root``.

    ``deliveries`` has the columns of the raw table, and ``loads`` are the finished loads. Returns the new ones.
    """
    write = uuid.uuid4().hex
    numbers = {b: number for number, b in enumerate(batch_ids, loads[-1]["load"] + 1)}
    history = changes = None
    if loads[-1]["load"] > 0:
        history = read_loads(spark, root, "raw", RAW_SCHEMA, loads)
        changes = read_loads(spark, root, "changes", CHANGES_SCHEMA, loads)
    numbered = F.broadcast(spark.createDataFrame(list(numbers.items()), "batch_id long, load long"))
    # The join alone would read the files of deliveries that were loaded long ago.
    waiting = deliveries.filter(F.col("batch_id").between(min(batch_ids), max(batch_ids))).join(numbered, "batch_id")
    waiting.select(*RAW_SCHEMA.fieldNames(), "load").write.parquet(f"{root}/raw/write={write}")
    for b in batch_ids:
        step(f"append:{b}")
    stored = spark.read.schema(T.StructType([*RAW_SCHEMA.fields, CHANGES_SCHEMA["load"]])).parquet(f"{root}/raw/write={write}")
    changed = changed_totals(changes, history, stored).withColumn("daily_total", total())
    changed.select(*CHANGES_SCHEMA.fieldNames()).write.parquet(f"{root}/changes/write={write}")
    added = []
    for b, number in numbers.items():
        step(f"transform:{b}")
        added.append(_finish(spark, root, number, b, write))
        step(f"done:{b}")
    return added


def apply_deliveries(
    spark: SparkSession,
    deliveries: DataFrame,
    root: str,
    initial_serving: DataFrame | None = None,
    on_step: Step | None = None,
) -> DataFrame:
    """Load every delivery in ``deliveries`` (rows with a ``batch_id``) in ascending order, each exactly once.

    The serving table starts from ``initial_serving`` on first use. ``on_step`` is called when a delivery's
    rows are written ('append:<b>'), when its totals are ('transform:<b>') and when it is loaded ('done:<b>');
    it may raise to stop the job. Returns the serving table.
    """
    step = on_step or (lambda label: None)
    loads = finished_loads(spark, root)
    if not loads:
        write = uuid.uuid4().hex
        if initial_serving is not None:
            first = conform(initial_serving, SERVING_SCHEMA).withColumn("load", F.lit(0).cast("long"))
            first.write.parquet(f"{root}/served/write={write}")
        loads.append(_finish(spark, root, 0, None, write))
    loaded = {row["batch_id"] for row in loads}
    waiting = sorted(b for (b,) in deliveries.select("batch_id").distinct().collect() if b not in loaded)
    if waiting:
        loads += load_deliveries(spark, root, loads, deliveries, waiting, step)
    return serving_table(spark, root, loads)


def incremental_batch_run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the deliveries of txn_raw one at a time onto a serving table holding served_totals."""
    root = new_workspace(spark, "incremental_batch_run")
    return apply_deliveries(spark, read_raw(spark, tables), root, initial_serving=read_served(spark, tables))


def resume_drill(spark: SparkSession, tables: str, stop_at: str | None = None) -> DataFrame:
    """Stop the delivery-by-delivery load once, then run it again with the same arguments.

    By default the stop falls inside the load of the middle delivery, after its files are written and
    before they become visible. The result must equal that of an uninterrupted run.
    """
    raw = read_raw(spark, tables)
    root = new_workspace(spark, "restart_after_stop")
    appended: list[str] = []

    def stop(label: str) -> None:
        step, _, delivery = label.partition(":")
        if step == "append":  # all deliveries are, before the totals of the first are loaded
            appended.append(delivery)
        if label == (stop_at or f"transform:{appended[len(appended) // 2]}"):
            raise StopRequested(label)

    try:
        apply_deliveries(spark, raw, root, initial_serving=read_served(spark, tables), on_step=stop)
    except StopRequested:
        pass
    return apply_deliveries(spark, raw, root, initial_serving=read_served(spark, tables))


INCREMENTAL_BATCH_RUN_SQL = (
    "WITH "
    + KEPT_CTE.strip()
    + """,
deliveries AS (SELECT DISTINCT batch_id AS b FROM txn_raw),
history AS (SELECT d.b, r.* FROM deliveries d JOIN txn_raw r ON r.batch_id <= d.b),
hranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY b, transaction_id
    ORDER BY batch_id DESC, amount DESC NULLS LAST, customer_id DESC NULLS LAST,
             "timestamp" DESC NULLS LAST, merchant DESC NULLS LAST, received_at DESC NULLS LAST
  ) AS rn FROM history
),
htotals AS (
  SELECT b, customer_id, CAST(timezone('UTC', "timestamp") AS DATE) AS transaction_date, sum(amount) AS total
  FROM hranked WHERE rn = 1 AND amount > 0 GROUP BY 1, 2, 3
),
last_loaded AS (
  SELECT customer_id, transaction_date, CAST(arg_max(total, b) AS FLOAT) AS daily_total
  FROM htotals WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(i.customer_id, s.customer_id) AS customer_id,
       coalesce(i.transaction_date, s.transaction_date) AS transaction_date,
       CASE WHEN i.customer_id IS NOT NULL THEN i.daily_total ELSE s.daily_total END AS daily_total
FROM served_totals s FULL JOIN last_loaded i
  ON s.customer_id = i.customer_id AND s.transaction_date = i.transaction_date
"""
)

RESTART_AFTER_STOP_SQL = INCREMENTAL_BATCH_RUN_SQL
