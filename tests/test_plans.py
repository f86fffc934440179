"""The physical plans have the shape that scales: pruned scans, partial aggregation, top-k limits."""

from __future__ import annotations

from daytally.operators import aggregates as agg
from daytally.operators import windows
from daytally.sources.tables import read_raw
from tests.compare import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transform_reads_only_needed_columns_and_combines_before_shuffles(spark):
    daily = agg.transform(read_raw(spark, data_dir("sf0.01")))
    text = plan(daily)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scan and all("merchant" not in s and "received_at" not in s for s in scan)
    assert "partial_max" in text and "partial_sum" in text
    assert text.count("Exchange hashpartitioning") == 2


def test_top_k_limits_rows_before_the_shuffle(spark):
    daily = agg.finite_daily_rows(agg.transform(read_raw(spark, data_dir("sf0.01"))))
    text = plan(windows.top_per_day(daily, 10))
    assert "WindowGroupLimit" in text


def test_audit_sample_filters_before_deduplication(spark):
    from daytally.plans.reports import audit_sample

    text = plan(audit_sample(spark, data_dir("sf0.01")))
    exchange = text.index("Exchange")
    assert "md5" in text[exchange:]
