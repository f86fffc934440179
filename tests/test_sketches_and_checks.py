"""Sketch estimates against exact answers, and the float narrowing check against numpy."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from daytally.operators import aggregates as agg
from daytally.plans import models, reports
from daytally.sources.tables import read_raw
from tests.compare import data_dir


def _cents(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_float_narrowing_matches_numpy(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        daily = agg.transform(read_raw(spark, folder)).collect()
        expect = set()
        for r in daily:
            x = r["daily_total"]
            if x is None or not np.isfinite(x):
                continue
            f = np.float32(x)
            if _cents(x) != Decimal(np.format_float_positional(f, unique=True, trim="-")).quantize(
                Decimal("0.01"), rounding=ROUND_HALF_UP
            ):
                expect.add((r["customer_id"], r["transaction_date"]))
        got = {(r[0], r[1]) for r in reports.float_narrowing_check(spark, folder).collect()}
        assert got == expect


def test_segments_and_forecast_cover_every_customer(spark):
    folder = data_dir("sf0.01")
    daily = agg.finite_daily_rows(agg.transform(read_raw(spark, folder)))
    customers = daily.select("customer_id").distinct().count()
    seg = models.customer_spend_segments(spark, folder)
    assert seg.count() == customers and seg.select("customer_id").distinct().count() == customers
    means = [r[1] for r in seg.groupBy("segment").agg(F.avg("avg_daily_total")).orderBy("segment").collect()]
    assert means == sorted(means)
    fc = models.daily_spend_forecast(spark, folder)
    assert fc.count() == customers
    assert fc.where("forecast_total < 0 or forecast_total is null").count() == 0
