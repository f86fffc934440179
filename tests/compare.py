"""Comparing a Spark result with the rows of a reference SQL query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("txn_raw", "txn_lines", "served_totals")


def data_dir(scale: str) -> str:
    """Folder of the input tables at a scale such as 'sf0.01' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", round(v, digits) + 0.0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x, digits) for x in v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    return ("v", str(v))


def normalize(rows, digits: int = 6) -> list[tuple]:
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(x, y) -> bool:
    if x == y:
        return True
    if x[0] == "num" and y[0] == "num":
        return math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-6)
    if x[0] == "list" and y[0] == "list" and len(x[1]) == len(y[1]):
        return all(_close(a, b) for a, b in zip(x[1], y[1]))
    return False


def assert_same(spark_df, sql: str, folder: str, digits: int = 4, check_names: bool = True) -> int:
    """Assert equal column names and equal rows as multisets; return the row count.

    Rows are sorted with numbers rounded to ``digits`` places, then compared value by value
    with a relative tolerance of 1e-9, since sums over doubles depend on the order of terms.
    """
    names, expected = duck_rows(sql, folder)
    got = [tuple(r) for r in spark_df.collect()]
    if check_names:
        assert spark_df.columns == names, (spark_df.columns, names)
    exact_a = sorted((tuple(_norm(v, 12) for v in r) for r in got), key=lambda r: tuple(_norm_key(v, digits) for v in r))
    exact_b = sorted((tuple(_norm(v, 12) for v in r) for r in expected), key=lambda r: tuple(_norm_key(v, digits) for v in r))
    ok = len(exact_a) == len(exact_b) and all(
        len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(exact_a, exact_b)
    )
    if not ok:
        a, b = normalize(got, digits), normalize(expected, digits)
        only_spark = [r for r in a if r not in b][:5]
        only_duck = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} reference rows\nonly Spark: {only_spark}\nonly reference: {only_duck}"
        )
    return len(exact_a)


def _norm_key(v, digits: int):
    if v[0] == "num":
        return ("num", round(v[1], digits))
    if v[0] == "list":
        return ("list", tuple(_norm_key(x, digits) for x in v[1]))
    return v
