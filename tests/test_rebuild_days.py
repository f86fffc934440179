"""Rebuilding days of the serving table, with hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from daytally.sources import serving

DAY = [dt.date(2024, 1, d) for d in (1, 2, 3)]
SCHEMA = "customer_id string, transaction_date date, daily_total double"


@pytest.mark.parametrize("by_date", [False, True])
def test_covered_days_hold_only_recomputed_totals(spark, scratch, by_date):
    table = f"{scratch}/keyspace/totals"
    before = [("a", DAY[0], 1.0), ("b", DAY[0], 2.0), ("a", DAY[1], 3.0), ("c", DAY[1], None)]
    serving.create_table(spark, table, initial=spark.createDataFrame(before, SCHEMA), partition_by_date=by_date)
    totals = spark.createDataFrame([("a", DAY[0], 9.5), ("d", DAY[2], 4.0), (None, DAY[1], 5.0), ("e", None, 6.0)], SCHEMA)
    expected = [("a", DAY[0], 9.5), ("a", DAY[1], 3.0), ("c", DAY[1], None), ("d", DAY[2], 4.0)]
    for _ in range(2):
        serving.rebuild_days(spark, table, totals)
        found = serving.read_table(spark, table).select("customer_id", "transaction_date", "daily_total")
        assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == expected
