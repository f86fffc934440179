"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from daytally.plans import arrivals, blocks, erasure, incremental, loads, quality, reports, revisions, serving_checks
from tests.compare import assert_same, data_dir

CASES = [
    (reports.daily_totals, reports.DAILY_TOTALS_SQL),
    (reports.customer_day_stats, reports.CUSTOMER_DAY_STATS_SQL),
    (reports.merchant_daily_totals, reports.MERCHANT_DAILY_TOTALS_SQL),
    (reports.customer_merchant_mix, reports.CUSTOMER_MERCHANT_MIX_SQL),
    (reports.top_customers_per_day, reports.TOP_CUSTOMERS_PER_DAY_SQL),
    (reports.customer_running_totals, reports.CUSTOMER_RUNNING_TOTALS_SQL),
    (reports.customer_rolling_7day, reports.CUSTOMER_ROLLING_7DAY_SQL),
    (reports.day_over_day_change, reports.DAY_OVER_DAY_CHANGE_SQL),
    (reports.daily_active_customers, reports.DAILY_ACTIVE_CUSTOMERS_SQL),
    (reports.hourly_volume, reports.HOURLY_VOLUME_SQL),
    (reports.customer_activity_span, reports.CUSTOMER_ACTIVITY_SPAN_SQL),
    (reports.amount_histogram, reports.AMOUNT_HISTOGRAM_SQL),
    (reports.audit_sample, reports.AUDIT_SAMPLE_SQL),
    (reports.hot_customer_detection, reports.HOT_CUSTOMER_DETECTION_SQL),
    (reports.local_day_totals, reports.LOCAL_DAY_TOTALS_SQL),
    (reports.correction_impact, reports.CORRECTION_IMPACT_SQL),
    (reports.transaction_trace, reports.TRANSACTION_TRACE_SQL),
    (quality.delivery_reconciliation, quality.DELIVERY_RECONCILIATION_SQL),
    (quality.duplicate_transactions_report, quality.DUPLICATE_TRANSACTIONS_REPORT_SQL),
    (quality.invalid_amount_quarantine, quality.INVALID_AMOUNT_QUARANTINE_SQL),
    (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    (quality.id_format_check, quality.ID_FORMAT_CHECK_SQL),
    (quality.merchant_variants_report, quality.MERCHANT_VARIANTS_REPORT_SQL),
    (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    (serving_checks.control_totals, serving_checks.CONTROL_TOTALS_SQL),
    (serving_checks.customer_lookup, serving_checks.CUSTOMER_LOOKUP_SQL),
    (serving_checks.preview_rows, serving_checks.PREVIEW_ROWS_SQL),
    (serving_checks.stale_serving_keys, serving_checks.STALE_SERVING_KEYS_SQL),
    (serving_checks.serving_drift_check, serving_checks.SERVING_DRIFT_CHECK_SQL),
    (serving_checks.serving_reconciliation_by_day, serving_checks.SERVING_RECONCILIATION_BY_DAY_SQL),
    (loads.daily_totals_transform, loads.DAILY_TOTALS_TRANSFORM_SQL),
    (loads.serving_table_create, loads.SERVING_TABLE_CREATE_SQL),
    (loads.serving_upsert_load, loads.SERVING_UPSERT_LOAD_SQL),
    (loads.serving_days_rebuild, loads.SERVING_DAYS_REBUILD_SQL),
    (reports.cohort_retention, reports.COHORT_RETENTION_SQL),
    (loads.load_diff, loads.LOAD_DIFF_SQL),
    (loads.rerun_idempotence, loads.RERUN_IDEMPOTENCE_SQL),
    (loads.serving_export_by_date, loads.SERVING_EXPORT_BY_DATE_SQL),
    (loads.csv_export, loads.CSV_EXPORT_SQL),
    (incremental.incremental_batch_run, incremental.INCREMENTAL_BATCH_RUN_SQL),
    (incremental.resume_drill, incremental.RESTART_AFTER_STOP_SQL),
    (blocks.positive_amounts, blocks.POSITIVE_AMOUNTS_SQL),
    (blocks.with_transaction_date, blocks.WITH_TRANSACTION_DATE_SQL),
    (blocks.latest_copies, blocks.LATEST_COPIES_SQL),
    (blocks.serving_typed_totals, blocks.SERVING_TYPED_TOTALS_SQL),
    (blocks.snapshot_overwrite, blocks.SNAPSHOT_OVERWRITE_SQL),
    (blocks.snapshot_scan, blocks.SNAPSHOT_SCAN_SQL),
    (arrivals.snapshot_time_travel, arrivals.SNAPSHOT_TIME_TRAVEL_SQL),
    (erasure.customer_erasure, erasure.CUSTOMER_ERASURE_SQL),
    (revisions.daily_total_revisions, revisions.DAILY_TOTAL_REVISIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert assert_same(job(spark, folder), sql, folder) >= 0
