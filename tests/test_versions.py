"""Versioned tables, erasure of customers, and revisions of daily totals, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T
from daytally.plans.arrivals import snapshot_history
from daytally.plans.erasure import erase_customers
from daytally.schemas import RAW_SCHEMA
from daytally.sources import fs
from daytally.sources.tables import read_raw
from daytally.sources.versions import VersionedTable
from tests.compare import data_dir

SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("n", T.LongType())])


def _table(spark, *versions):
    table = VersionedTable(spark, "test", SCHEMA)
    for rows in versions:
        table.overwrite(spark.createDataFrame(rows, SCHEMA))
    return table


def test_versions_stay_readable(spark):
    table = _table(spark, [("a", 1), ("b", 2)], [("c", 3)])
    assert [r["n"] for r in table.read().collect()] == [3]
    assert sorted(r["n"] for r in table.read(0).collect()) == [1, 2]
    history = table.history().orderBy("version").collect()
    assert [(r["version"], r["read_version"], r["num_output_rows"]) for r in history] == [(0, None, 2), (1, 0, 1)]
    assert all(r["num_files"] > 0 and r["num_output_bytes"] > 0 for r in history)
    assert history[0]["committed_at"] <= history[1]["committed_at"]
    assert table.version_at(F.lit(history[1]["committed_at"])) == 1
    assert table.version_at(F.lit("1999-01-01").cast("timestamp")) is None


def test_failed_write_adds_no_version(spark):
    table = _table(spark, [("a", 1)])
    broken = spark.range(4).select(F.lit("x").alias("customer_id"), F.raise_error(F.lit("stop")).cast("long").alias("n"))
    try:
        table.overwrite(broken)
        raise AssertionError("the write should fail")
    except Exception as error:
        assert "stop" in str(error)
    assert table.last_version() == 0 and table.read().count() == 1


def test_history_of_arrival_days(spark):
    raw = read_raw(spark, data_dir("sf0.001"))
    days = raw.groupBy(F.to_date("received_at").alias("day")).count().orderBy("day").collect()
    rows = snapshot_history(spark, data_dir("sf0.001")).orderBy("version").collect()
    assert [(r["version"], r["num_output_rows"]) for r in rows] == [(i, r["count"]) for i, r in enumerate(days)]


def test_erased_customers_are_in_no_file(spark):
    table = _table(spark, [("C1", 1), (" c1 ", 2), ("C2", 3), (None, 4)], [("C1", 5), ("C11", 6)])
    before = table.folder
    report = erase_customers(spark, {"t": table}, ["C1 ", "C9"]).collect()
    assert [tuple(r) for r in report] == [("t", 2, 1, 1)]
    assert not fs.exists(spark, before)
    assert sorted(r["n"] for r in spark.read.parquet(table.folder).collect()) == [3, 4, 6]
    assert [r["n"] for r in table.read().collect()] == [6] and table.read(0).count() == 2
    assert [tuple(r) for r in erase_customers(spark, {"t": table}, ["C1"]).collect()] == [("t", 1, 0, 1)]
    assert erase_customers(spark, {"t": table}, []).first()["rows_erased"] == 0


def test_rows_of_one_day_are_not_gathered_in_one_task(spark, scratch):
    """Each part of the input writes its own files, also if Spark would shuffle the join."""
    # Made up: three days of arrival, spread over all parts.
    day = F.timestamp_seconds(F.lit(1_772_000_000) + F.col("id") % 3 * 86_400)
    values = {"batch_id": F.col("id"), "received_at": day}
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]
    spark.range(0, 400, 1, 4).select(*columns).write.parquet(f"{scratch}/txn_raw.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        versions = snapshot_history(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(row["num_output_rows"] for row in versions) == [133, 133, 134]
    assert all(row["num_files"] > 1 for row in versions)
