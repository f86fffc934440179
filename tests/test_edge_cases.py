"""Hand-made edge cases for the transform and the keyed upsert."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daytally.operators import aggregates as agg
from daytally.operators.dedup import first_copy, keep_one, latest_copy
from daytally.schemas import DAILY_KEY, RAW_SCHEMA, SERVING_SCHEMA
from daytally.sources import serving

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(UTC)


# Made-up transactions covering copies, invalid amounts, day edges, nulls and NaN.
EDGE_ROWS = [
    ("t01", "C1", 10.25, "2024-01-01T10:00:00.123456Z", "A", 1),
    ("t01", "C1", 10.25, "2024-01-01T10:00:00.123456Z", "A", 1),
    ("t02", "C1", 0.5, "2024-01-01T23:59:59.999999Z", "B", 1),
    ("t03", "C1", 7.0, "2024-01-02T00:00:00Z", "A", 1),
    ("t04", "C2", 0.0, "2024-01-01T09:00:00Z", "A", 1),
    ("t05", "C2", -10.5, "2024-01-01T09:00:00Z", "A", 1),
    ("t06", "C2", None, "2024-01-01T09:00:00Z", "A", 1),
    ("t07", "C3", 20.0, "2024-01-01T08:00:00Z", "A", 1),
    ("t07", "C3", -50.0, "2024-01-01T09:00:00Z", "A", 2),
    ("t08", "C4", 3.0, "2024-01-01T20:30:00Z", "A", 1),
    ("t09", None, 4.0, "2024-01-01T09:00:00Z", "A", 1),
    ("t10", "C5", 5.0, None, "A", 1),
    (None, "C6", 1.0, "2024-01-01T08:00:00Z", "A", 1),
    (None, "C6", 2.0, "2024-01-01T09:00:00Z", "A", 1),
    ("t11", "C7", float("nan"), "2024-01-01T09:00:00Z", "A", 1),
    ("t12", "C8", 131072.01, "2024-01-01T09:00:00Z", "A", 1),
    ("t13", "C1 ", 1.0, "2024-01-01T09:00:00Z", "A", 1),
]


@pytest.fixture()
def edge(spark):
    rows = [
        (t, c, a, ts(s) if s else None, m, b, ts("2024-01-03T00:00:00Z")) for t, c, a, s, m, b in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def as_dict(rows):
    return {(r[0], r[1]): r[2] for r in rows}


def test_daily_totals_edge_cases(edge):
    got = as_dict(agg.transform(edge).collect())
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert got[("C1", d1)] == pytest.approx(10.75)  # copy counted once, amount below 1 kept, last microsecond
    assert got[("C1", d2)] == 7.0  # midnight opens the next day
    assert ("C2", d1) not in got  # zero, negative and null amounts all dropped
    assert ("C3", d1) not in got  # the later, invalid copy survives and is dropped
    assert got[("C4", d1)] == 3.0
    assert got[(None, d1)] == 4.0  # null customer forms its own group
    assert got[("C5", None)] == 5.0  # null time forms its own group
    assert got[("C6", d1)] == 2.0  # null ids collapse to one row: the greatest amount
    assert got[("C7", d1)] != got[("C7", d1)]  # NaN passes validation and makes the total NaN
    assert got[("C8", d1)] == 131072.01
    assert got[("C1 ", d1)] == 1.0  # ids are not trimmed
    assert len(got) == 9


def test_float_narrowing_of_served_total(spark, edge):
    served = serving.conform(agg.transform(edge), SERVING_SCHEMA)
    row = served.where(F.col("customer_id") == "C8").first()
    assert row["daily_total"] == pytest.approx(131072.015625)


def test_zone_moves_late_evening_to_next_day(edge):
    got = as_dict(agg.transform(edge, tz="Asia/Kolkata").collect())
    assert got[("C4", dt.date(2024, 1, 2))] == 3.0  # 20:30Z is 02:00 the next day in India
    assert got[("C1", dt.date(2024, 1, 2))] == pytest.approx(7.5)  # 23:59:59Z moves too


def test_dedup_survivor_rules(edge):
    latest = {r["transaction_id"]: r for r in latest_copy(edge).collect()}
    first = {r["transaction_id"]: r for r in first_copy(edge).collect()}
    assert latest["t07"]["amount"] == -50.0 and first["t07"]["amount"] == 20.0
    assert latest[None]["amount"] == 2.0
    assert len(latest) == len({r[0] for r in EDGE_ROWS})


def test_results_do_not_depend_on_partitioning(edge):
    a = sorted(map(str, agg.transform(edge).collect()))
    b = sorted(map(str, agg.transform(edge.repartition(7, "merchant")).collect()))
    c = sorted(map(str, agg.transform(edge.coalesce(1)).collect()))
    assert a == b == c


def test_dedup_is_idempotent(edge):
    once = latest_copy(edge)
    twice = latest_copy(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_keep_one_prefers_nan_over_numbers_and_numbers_over_null(spark):
    df = spark.createDataFrame([("a", None), ("a", 5.0), ("a", float("nan")), ("b", None), ("b", 1.0)], "k string, v double")
    got = {r["k"]: r["v"] for r in keep_one(df, ["k"], prefer=["v"]).collect()}
    assert got["a"] != got["a"] and got["b"] == 1.0


def _serving(spark, scratch, by_date=False):
    table = f"{scratch}/ns/serving"
    assert serving.create_table(spark, table, SERVING_SCHEMA, DAILY_KEY, partition_by_date=by_date)
    return table


def _incoming(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, transaction_date date, daily_total double")


def _state(spark, table):
    return {(r[0], r[1]): r[2] for r in serving.read_table(spark, table).collect()}


def test_create_table_leaves_existing_table(spark, scratch):
    table = _serving(spark, scratch)
    serving.upsert(spark, table, _incoming(spark, [("C1", dt.date(2024, 1, 1), 1.0)]))
    assert not serving.create_table(spark, table, SERVING_SCHEMA, DAILY_KEY)
    assert len(_state(spark, table)) == 1
    assert serving.definition(spark, table).key == DAILY_KEY


def test_date_folders_rewrite_only_touched_dates(spark, scratch):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    table = _serving(spark, scratch, by_date=True)
    serving.upsert(spark, table, _incoming(spark, [("C1", d1, 1.0), ("C1", d2, 2.0)]))
    first = list(serving.bucket_folders(spark, table).values())
    serving.upsert(spark, table, _incoming(spark, [("C2", d2, 3.0)]))
    second = list(serving.bucket_folders(spark, table).values())
    assert len(first) == len(second) == 2
    assert [d for d in first if "2024-01-01" in d] == [d for d in second if "2024-01-01" in d]
    assert [d for d in first if "2024-01-02" in d] != [d for d in second if "2024-01-02" in d]
    assert _state(spark, table) == {("C1", d1): 1.0, ("C1", d2): 2.0, ("C2", d2): 3.0}
    assert sorted(r.transaction_date for r in serving.read_table(spark, table).where("transaction_date = '2024-01-01'").collect()) == [d1]
