"""Buckets of the keyed serving table: what a load stores anew, and what changed between versions."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import pytest

from daytally.plans import loads
from daytally.sources import fs, serving

DAY = dt.date(2024, 1, 1)
SCHEMA = "customer_id string, transaction_date date, daily_total double"


def totals(spark, values: dict[str, float | None]):
    return spark.createDataFrame([(customer, DAY, value) for customer, value in values.items()], SCHEMA)


def served(spark, table, version=None) -> dict:
    return {r[0]: r[2] for r in serving.read_table(spark, table, version).collect()}


@pytest.fixture()
def table(spark, scratch):
    name = f"{scratch}/keyspace/totals"
    serving.create_table(spark, name, initial=totals(spark, {f"C{i}": float(i) for i in range(200)}), buckets=8)
    return name


def test_load_stores_only_touched_buckets(spark, table):
    before = serving.bucket_folders(spark, table)
    assert len(before) == 8
    result = serving.upsert(spark, table, totals(spark, {"C7": 70.0}))
    assert (result.version, result.loaded_rows, result.rejected_rows) == (1, 1, 0)
    after = serving.bucket_folders(spark, table)
    assert sum(after[b] != before[b] for b in before) == 1
    first = {f"C{i}": float(i) for i in range(200)}
    assert served(spark, table) == first | {"C7": 70.0}
    assert served(spark, table, 0) == first


def test_merge_shuffles_whole_buckets_once(spark, table):
    serving.upsert(spark, table, totals(spark, {f"C{i}": 1.0 for i in range(100, 300)}))
    for folder in serving.bucket_folders(spark, table).values():
        assert len(list(Path(folder).glob("*.parquet"))) == 1


def test_failed_load_leaves_the_table_readable(spark, table, monkeypatch):
    before = served(spark, table)

    def stop(*_):
        raise OSError("stopped before the load was published")

    with monkeypatch.context() as patch:
        patch.setattr(fs, "publish_folder", stop)
        with pytest.raises(OSError):
            serving.upsert(spark, table, totals(spark, {"C1": -1.0, "new": 5.0}))
    assert served(spark, table) == before
    serving.upsert(spark, table, totals(spark, {"C1": -1.0, "new": 5.0}))
    assert served(spark, table) == before | {"C1": -1.0, "new": 5.0}


def test_changes_label_every_key(spark, scratch):
    table = f"{scratch}/totals"
    nan = float("nan")
    serving.create_table(spark, table, initial=totals(spark, {"a": 1.0, "b": nan, "c": None, "d": 4.0, "e": None}), buckets=3)
    serving.upsert(spark, table, totals(spark, {"a": 1.5, "b": nan, "c": None, "e": 2.0, "f": 6.0}))
    found = {r["customer_id"]: tuple(r)[2:] for r in serving.changes(spark, table, 0).collect()}
    status, old, new = found.pop("b")
    assert status == "unchanged" and math.isnan(old) and math.isnan(new)
    assert found == {
        "a": ("updated", 1.0, 1.5),
        "c": ("unchanged", None, None),
        "d": ("unchanged", 4.0, 4.0),
        "e": ("updated", None, 2.0),
        "f": ("inserted", None, 6.0),
    }
    # A repeated load stores new versions of the same content, so nothing is left to join.
    serving.upsert(spark, table, totals(spark, {"a": 1.5, "f": 6.0}))
    again = serving.changes(spark, table, 1)
    assert {r["status"] for r in again.collect()} == {"unchanged"} and again.count() == 6
    # Days that are rebuilt lose the keys that their new totals lack.
    serving.rebuild_days(spark, table, totals(spark, {"a": 1.5}))
    assert served(spark, table) == {"a": 1.5}
    labels = {r["customer_id"]: r["status"] for r in serving.changes(spark, table, 2).collect()}
    assert labels == {"a": "unchanged"} | dict.fromkeys("bcdef", "removed")


def test_export_replaces_the_earlier_one(spark, scratch):
    folder = f"{scratch}/export"
    loads.export_by_date(totals(spark, {"a": 1.0}), folder)
    loads.export_by_date(totals(spark, {"b": 2.0, "c": None}), folder)
    found = spark.read.parquet(folder)
    assert sorted((r["customer_id"], r["transaction_date"], r["daily_total"]) for r in found.collect()) == [
        ("b", DAY, 2.0),
        ("c", DAY, None),
    ]


def test_small_loads_wait_beside_the_buckets(spark, scratch):
    """A waiting load leaves the buckets alone; every version reads as if each load had been merged at once."""
    made_up = [{"a": 1.0, "b": 1.0}, {"b": 2.0, "c": 2.0}, {"a": 3.0}, {"c": 4.0, "d": 4.0}, {"d": 5.0}]
    for name, most_waiting in (("merged", 0), ("waiting", 2)):
        serving.create_table(spark, f"{scratch}/{name}")
        for values in made_up:
            serving.upsert(spark, f"{scratch}/{name}", totals(spark, values), most_waiting=most_waiting)
    waiting = f"{scratch}/waiting"
    assert [len(serving.waiting_loads(spark, waiting, v)) for v in range(5)] == [1, 2, 0, 1, 2]
    assert set(serving.bucket_folders(spark, waiting, 4).values()) == set(serving.bucket_folders(spark, waiting, 2).values())

    def rows_of(df):
        return sorted(map(tuple, df.collect()))

    for v in range(5):
        assert rows_of(serving.read_table(spark, waiting, v)) == rows_of(serving.read_table(spark, f"{scratch}/merged", v))
    assert rows_of(serving.changes(spark, waiting, 1, 4)) == rows_of(serving.changes(spark, f"{scratch}/merged", 1, 4))
    serving.rebuild_days(spark, waiting, totals(spark, {"e": 6.0}))
    assert served(spark, waiting) == {"e": 6.0}
