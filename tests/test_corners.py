"""Times, totals and amounts at the ends of their ranges, with rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daytally.functions.floats import loses_a_cent, round_cents
from daytally.functions.time import utc_day
from daytally.plans import reports
from daytally.plans.incremental import apply_deliveries
from daytally.schemas import RAW_SCHEMA

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("moment", ["9999-12-31T23:59:59.999999Z", "2300-05-01T00:00:00Z", "1969-12-31T23:59:59.999999Z"])
def test_utc_day_keeps_the_last_microsecond(spark, moment):
    day = spark.range(1).select(utc_day(F.lit(moment).cast("timestamp")).cast("string")).first()[0]
    assert day == moment[:10]


def test_cents_are_rounded_once(spark):
    row = spark.range(1).select(round_cents(F.lit(12.344999999999999)), round_cents(F.lit(0.125)), loses_a_cent(F.lit(1e30))).first()
    assert (float(row[0]), float(row[1])) == (12.34, 0.13)
    assert row[2] is True  # the float nearest to 1e30 is another number


def test_very_large_amount_does_not_end_a_report(spark, scratch):
    rows = [("t1", "C1", 1e30, NOON, "M", 1, NOON), ("t1", "C1", 2.0, NOON, "M", 2, NOON)]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{scratch}/txn_raw.parquet")
    assert reports.correction_impact(spark, scratch).count() == 1
    assert reports.float_narrowing_check(spark, scratch).count() == 0


def test_late_delivery_is_applied_when_it_comes(spark, scratch):
    rows = [(f"t{b}", "C1", float(b), NOON, "M", b, NOON) for b in (1, 2, 3)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    apply_deliveries(spark, raw.filter("batch_id <> 2"), scratch)
    out = apply_deliveries(spark, raw, scratch)
    assert [r["daily_total"] for r in out.collect()] == [6.0]
