"""Days, hours and exported timestamps do not depend on the session time zone."""

from __future__ import annotations

import pytest

from daytally.plans import loads, quality, reports
from tests.compare import assert_same, data_dir


@pytest.mark.parametrize(
    "job,sql",
    [
        (reports.daily_totals, reports.DAILY_TOTALS_SQL),
        (reports.hourly_volume, reports.HOURLY_VOLUME_SQL),
        (reports.local_day_totals, reports.LOCAL_DAY_TOTALS_SQL),
        (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
        (loads.csv_export, loads.CSV_EXPORT_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_results_under_another_session_time_zone(spark, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        folder = data_dir("sf0.01")
        assert assert_same(job(spark, folder), sql, folder) > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
