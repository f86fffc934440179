"""The daily totals transform against a brute-force version on generated odd inputs."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daytally.operators import aggregates as agg
from daytally.schemas import RAW_SCHEMA

UTC = dt.timezone.utc
TIMES = [
    None,
    dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC),
    dt.datetime(2024, 1, 1, 23, 59, 59, 999999, tzinfo=UTC),
    dt.datetime(2024, 1, 2, 0, 0, tzinfo=UTC),
    dt.datetime(1970, 1, 1, 0, 0, tzinfo=UTC),
]
AMOUNTS = [None, float("nan"), float("inf"), -1.0, 0.0, 0.5, 10.25, 99.99]

# Generated rows: few ids and customers so that copies and shared keys are common.
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, "t1", "t2", "T1", "t3"]),
        st.sampled_from([None, "C1", "C1 ", "C2"]),
        st.sampled_from(AMOUNTS),
        st.sampled_from(TIMES),
        st.integers(min_value=1, max_value=3),
    ),
    max_size=14,
)


def amount_rank(a):
    if a is None:
        return (0, 0.0)
    if math.isnan(a):
        return (2, 0.0)
    return (1, a)


def none_low(v):
    return (0, "") if v is None else (1, v)


def brute_force(rows):
    best = {}
    for tid, cid, amount, ts, batch in rows:
        rank = (batch, amount_rank(amount), none_low(cid), none_low(ts))
        if tid not in best or rank > best[tid][0]:
            best[tid] = (rank, (cid, amount, ts))
    totals = {}
    for _, (cid, amount, ts) in best.values():
        if amount is None or not (math.isnan(amount) or amount > 0):
            continue
        day = None if ts is None else ts.astimezone(UTC).date()
        totals[(cid, day)] = totals.get((cid, day), 0.0) + amount
    return totals


def same(a, b):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or math.isclose(a, b, rel_tol=1e-12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_transform_matches_brute_force(spark, rows):
    received = dt.datetime(2024, 1, 5, tzinfo=UTC)
    df = spark.createDataFrame([(t, c, a, ts, "M", b, received) for t, c, a, ts, b in rows], RAW_SCHEMA)
    got = {(r[0], r[1]): r[2] for r in agg.transform(df).collect()}
    expected = brute_force(rows)
    assert set(got) == set(expected)
    assert all(same(got[k], expected[k]) for k in expected)
