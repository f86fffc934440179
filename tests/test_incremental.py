"""Delivery-by-delivery loading resumes exactly after a stop at any step."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from daytally.operators.aggregates import transform
from daytally.plans import incremental
from daytally.plans.incremental import CHANGES_SCHEMA, StopRequested, apply_deliveries, daily_totals, finished_loads, read_loads
from daytally.schemas import RAW_SCHEMA
from daytally.sources.tables import read_raw, read_served
from tests.compare import data_dir, normalize


def state(df):
    return sorted((r[0], r[1], "NaN" if r[2] is not None and math.isnan(r[2]) else r[2]) for r in df.collect())


@pytest.mark.parametrize("order", [sorted, lambda ids: sorted(ids, key=lambda b: (b % 2, b))])
def test_refreshed_totals_equal_recomputed_totals(spark, scratch, order):
    """Also when deliveries arrive after later ones."""
    for scale in ("sf0.01", "odd"):
        raw = read_raw(spark, data_dir(scale))
        for b in order(row[0] for row in raw.select("batch_id").distinct().collect()):
            apply_deliveries(spark, raw.where(raw["batch_id"] == b), f"{scratch}/{scale}")
        refreshed = daily_totals(spark, f"{scratch}/{scale}")
        assert normalize(refreshed.collect(), 6) == normalize(transform(raw).collect(), 6)


def test_stop_anywhere_then_resume(spark, scratch):
    folder = data_dir("sf0.001")
    raw, served = read_raw(spark, folder), read_served(spark, folder)
    expected = state(apply_deliveries(spark, raw, f"{scratch}/clean", initial_serving=served))
    ids = [int(r[0]) for r in raw.select("batch_id").distinct().orderBy("batch_id").collect()]
    labels = [f"{step}:{b}" for b in ids for step in ("append", "transform", "done")]
    for i, label in enumerate(labels):
        root = f"{scratch}/run{i}"

        def stop(at, label=label):
            if at == label:
                raise StopRequested(at)

        try:
            apply_deliveries(spark, raw, root, initial_serving=served, on_step=stop)
            stopped = False
        except StopRequested:
            stopped = True
        assert stopped, label
        resumed = apply_deliveries(spark, raw, root, initial_serving=served)
        assert state(resumed) == expected, label
        loads = finished_loads(spark, root)
        assert [r["batch_id"] for r in loads] == [None, *ids], label  # each delivery loaded exactly once
        assert read_loads(spark, root, "raw", RAW_SCHEMA, loads).count() == raw.count()


def test_a_load_writes_only_the_totals_it_changes(spark, scratch):
    # Made up: a correction, a customer changed, a copy sent again, and a transaction taken back.
    day = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    sent = [
        [("a", "C1", 10.0), ("b", "C1", 5.25), ("c", "C2", 7.0), (None, "C3", 1.0)],
        [("a", "C1", 12.0), ("b", "C1", 5.25), ("c", "C2", -1.0)],
        [("b", "C4", 5.25), ("a", "C1", 12.0), ("d", "C2", math.inf), ("e", "C2", math.nan)],
        [("d", "C2", 3.0), ("e", "C2", 0.0)],
    ]
    written = []
    for b, rows in enumerate(sent):
        delivery = spark.createDataFrame([(i, c, a, day, "m", b, day) for i, c, a in rows], RAW_SCHEMA)
        apply_deliveries(spark, delivery, scratch)
        changes = read_loads(spark, scratch, "changes", CHANGES_SCHEMA, finished_loads(spark, scratch)[-1:])
        written.append(sorted((r["customer_id"], str(r["daily_total"])) for r in changes.collect()))
    assert written == [
        [("C1", "15.25"), ("C2", "7.0"), ("C3", "1.0")],
        [("C1", "17.25"), ("C2", "None")],
        [("C1", "12.0"), ("C2", "nan"), ("C4", "5.25")],
        [("C2", "3.0")],
    ]
    assert {r["customer_id"]: r["daily_total"] for r in daily_totals(spark, scratch, until=2).collect()} == {"C1": 17.25, "C3": 1.0}


def test_deliveries_that_wait_together_are_written_together(spark, scratch):
    """Each still has its own load, and the totals after it are those of loading one by one."""
    raw = read_raw(spark, data_dir("sf0.01"))
    ids = sorted(row[0] for row in raw.select("batch_id").distinct().collect())
    for b in ids:
        apply_deliveries(spark, raw.where(raw["batch_id"] == b), f"{scratch}/single")
    apply_deliveries(spark, raw, f"{scratch}/together")
    loads = finished_loads(spark, f"{scratch}/together")
    assert [row["batch_id"] for row in loads] == [None, *ids]
    assert len({row["write"] for row in loads[1:]}) == 1
    for load in range(1, len(ids) + 1):
        single, together = (daily_totals(spark, f"{scratch}/{name}", until=load) for name in ("single", "together"))
        assert normalize(single.collect(), 6) == normalize(together.collect(), 6), load


def test_records_of_finished_loads_are_read_once(spark, scratch, monkeypatch):
    folder, read = data_dir("sf0.001"), []
    monkeypatch.setattr(incremental, "finished_loads", lambda *at: read.append(at) or finished_loads(*at))
    served = apply_deliveries(spark, read_raw(spark, folder), scratch, initial_serving=read_served(spark, folder))
    assert len(read) == 1
    assert state(served) == state(incremental.serving_table(spark, scratch))


def test_a_resumed_load_skips_files_of_other_loads(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.01"))
    apply_deliveries(spark, raw, scratch)
    first = finished_loads(spark, scratch)[:2]
    plan = read_loads(spark, scratch, "raw", RAW_SCHEMA, first)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(load,0), LessThanOrEqual(load,1)" in plan


def test_drill_stops_in_the_middle_delivery(spark, scratch, monkeypatch):
    """Rows without a delivery belong to no load."""
    folder = data_dir("sf0.01")
    raw = read_raw(spark, folder)
    raw.unionByName(raw.limit(5).withColumn("batch_id", F.lit(None).cast("long"))).write.parquet(f"{scratch}/txn_raw.parquet")
    read_served(spark, folder).write.parquet(f"{scratch}/served_totals.parquet")
    ids = sorted(row[0] for row in raw.select("batch_id").distinct().collect())
    loaded, load = [], incremental.load_deliveries

    def recorded(spark, root, loads, deliveries, batch_ids, step):
        loaded.append(batch_ids)
        return load(spark, root, loads, deliveries, batch_ids, step)

    monkeypatch.setattr(incremental, "load_deliveries", recorded)
    resumed = state(incremental.resume_drill(spark, scratch))
    assert loaded == [ids, ids[len(ids) // 2 :]]
    assert resumed == state(incremental.incremental_batch_run(spark, scratch))
