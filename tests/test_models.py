"""Forecast and segments against plain numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from daytally.operators.forecast import next_day_forecast
from daytally.operators.segments import segment_customers

SCHEMA = "customer_id string, transaction_date date, daily_total double"
START = dt.date(2024, 1, 1)


def _daily(spark, totals):
    rows = [(c, START + dt.timedelta(d), float(x)) for c, days in totals.items() for d, x in days.items()]
    return spark.createDataFrame(rows, SCHEMA)


def _fitted(days, half_life):
    first, last = min(days), max(days)
    x = np.arange(first, last + 1)
    if len(x) == 1:
        return days[last]
    y = np.array([days.get(d, 0.0) for d in x])
    slope, at_last = np.polyfit(x - last, y, 1, w=np.sqrt(0.5 ** ((last - x) / half_life)))
    return max(at_last + slope, 0.0)


def test_forecast_is_a_weighted_fit_of_all_days(spark):
    totals = {
        "one": {3: 12.0},
        "two": {0: 10.0, 1: 20.0},
        "gaps": {0: 5.0, 9: 7.0, 30: 100.0, 31: 50.0},
        "falling": {0: 90.0, 1: 30.0, 2: 1.0},
        "long": {d: 10 + d % 7 for d in range(400)},
    }
    found = {r["customer_id"]: r["forecast_total"] for r in next_day_forecast(_daily(spark, totals), 7.0).collect()}
    assert found == pytest.approx({c: _fitted(days, 7.0) for c, days in totals.items()}, rel=1e-6, abs=1e-9)


def test_old_days_influence_the_forecast(spark):
    recent = {d: 10.0 for d in range(40, 60)}
    daily = _daily(spark, {"a": {0: 10.0, **recent}, "b": {0: 9000.0, **recent}})
    a, b = (r["forecast_total"] for r in next_day_forecast(daily).orderBy("customer_id").collect())
    assert a != pytest.approx(b, rel=1e-6)


def test_another_iteration_changes_no_segment(spark):
    dice = np.random.default_rng(1)
    daily = _daily(spark, {f"c{i}": {d: dice.lognormal(i % 5) for d in range(1 + i % 9)} for i in range(200)})
    rows = segment_customers(daily, k=4).toPandas()
    raw = np.log1p(rows[["active_days", "avg_daily_total", "max_daily_total", "total_spend"]].to_numpy())
    points = (raw - raw.mean(0)) / raw.std(0, ddof=1)
    centres = np.stack([points[rows["segment"] == s].mean(0) for s in range(4)])
    nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
    assert (nearest == rows["segment"]).all()
    with pytest.raises(RuntimeError, match="settled"):
        segment_customers(daily, k=4, max_iter=1)
