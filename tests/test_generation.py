"""Injected copies and invalid amounts: exact counts, repeatable, independent of partitioning."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from daytally.operators.inject import choose_rows, inject_duplicates, inject_invalid
from daytally.sources.tables import read_raw
from tests.compare import data_dir


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def rows(df):
    return Counter(tuple(_key(v) for v in r) for r in df.collect())


def test_duplicates_exact_count_and_copies_of_input_rows(spark):
    raw = read_raw(spark, data_dir("odd"))
    n = raw.count()
    out = inject_duplicates(raw, 0.1, seed=3)
    before, after = rows(raw), rows(out)
    assert sum(after.values()) == n + math.floor(n * 0.1)
    assert set(after) == set(before)
    assert all(after[r] - before[r] in (0,) or after[r] <= 2 * before[r] for r in after)
    assert sum(after[r] - before[r] for r in after) == math.floor(n * 0.1)


def test_duplicates_repeatable_and_partition_independent(spark):
    raw = read_raw(spark, data_dir("sf0.001"))
    a = rows(inject_duplicates(raw, 0.1, seed=5))
    b = rows(inject_duplicates(raw.repartition(5), 0.1, seed=5))
    c = rows(inject_duplicates(raw, 0.1, seed=6))
    assert a == b and a != c


def test_invalid_amounts_apply_to_every_copy(spark):
    raw = read_raw(spark, data_dir("sf0.01"))
    n = raw.count()
    out = inject_invalid(raw, fraction=0.1, seed=1)
    assert out.count() == n

    def amounts(df):
        got = {}
        for r in df.select("transaction_id", "amount").collect():
            got.setdefault(r[0], []).append(_key(r[1]))
        return {k: sorted(v, key=str) for k, v in got.items()}

    before, after = amounts(raw), amounts(out)
    changed = [k for k in after if after[k] != before[k]]
    assert None not in changed
    assert 0 < len(changed) <= math.floor(n * 0.1)
    for k in changed:
        assert len(set(after[k])) == 1 and after[k][0] in (0.0, -10.5, -50.0)
    unchanged_cols = ["transaction_id", "customer_id", "timestamp", "merchant", "batch_id", "received_at"]
    assert rows(out.select(*unchanged_cols)) == rows(raw.select(*unchanged_cols))
    assert rows(inject_invalid(raw.repartition(4), fraction=0.1, seed=1)) == rows(out)


def test_choice_is_exact_and_never_exceeds_the_copies(spark):
    values = [None] * 700 + [1] * 1 + [2] * 3 + list(range(3, 1300))
    df = spark.createDataFrame([(v, None) for v in values], "v long, w double")
    have = Counter(values)
    for fraction in (0.0, 0.001, 0.1, 1 / 3, 0.77, 1.0):
        got = {r["v"]: r["_chosen"] for r in choose_rows(df, fraction, 1, "test").collect()}
        assert sum(got.values()) == math.floor(len(values) * fraction)
        assert all(0 < n <= have[v] for v, n in got.items())


def test_copies_of_a_very_frequent_row_are_made_by_many_tasks(spark):
    frequent = spark.range(300_000).select(F.lit("same").alias("k"), F.lit(1.0).alias("amount"))
    df = frequent.unionByName(spark.range(600_000).select(F.col("id").cast("string").alias("k"), F.lit(2.0).alias("amount")))
    out = inject_duplicates(df, 0.5, seed=4)
    added = [r["count"] for r in out.filter("k = 'same'").groupBy(F.spark_partition_id()).count().collect()]
    assert out.count() == 1_350_000
    assert abs(sum(added) - 450_000) <= 1
    # The row's 150,000 copies are made in parts that are spread over the tasks.
    assert max(added) < 100_000
