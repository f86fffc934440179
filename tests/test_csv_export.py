"""The written text of CSV exports, and their round trip."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

from daytally.schemas import RAW_SCHEMA
from daytally.sources import csvfiles

UTC = dt.timezone.utc
TIME = dt.datetime(2024, 5, 1, 9, 30, 0, 7, tzinfo=UTC)
HEADER = "transaction_id,customer_id,amount,timestamp,merchant,batch_id,received_at"


def _row(i, customer="C1", amount=1.5, time=TIME, merchant="SHOP"):
    return (i, customer, amount, time, merchant, 1, TIME)


def _text(folder):
    return "".join(f.read_text(newline="") for f in sorted(Path(folder).glob("part-*")))


def test_written_text(spark, scratch):
    rows = [
        _row("a", customer="C1 "),
        _row(" b", merchant='say "hi", you'),
        _row("", merchant=None),
        _row("c", merchant="two\nlines", time=None),
        _row("d", amount=float("inf"), time=dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)),
    ]
    folder = f"{scratch}/out"
    csvfiles.write_csv(spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1), folder)
    time = "2024-05-01T09:30:00.000007Z"
    assert _text(folder) == "\n".join(
        [
            HEADER,
            f'a,"C1 ",1.5,{time},SHOP,1,{time}',
            f'" b",C1,1.5,{time},"say ""hi"", you",1,{time}',
            f'"",C1,1.5,{time},,1,{time}',
            f'c,C1,1.5,,"two\nlines",1,{time}',
            f"d,C1,Infinity,1969-12-31T23:59:59.999999Z,SHOP,1,{time}",
            "",
        ]
    )


def test_values_read_back_unchanged(spark, scratch):
    odd = ["", " ", '"', '""', ",", "\r\n", "\n", "\t x", "null", "NaN", "\\", '\\"', "é", "é", "#a", None]
    rows = [_row(text, merchant=text, customer=odd[i - 1]) for i, text in enumerate(odd)]
    rows += [_row("n", amount=x) for x in (None, -0.0, 1e300, 5e-324, 0.1 + 0.2, float("-inf"))]
    folder = f"{scratch}/out"
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    csvfiles.write_csv(df.repartition(3), folder)
    found = csvfiles.read_export(spark, folder, RAW_SCHEMA).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, df.collect()))
    csvfiles.write_csv(spark.createDataFrame([_row("x", amount=math.nan)], RAW_SCHEMA), folder)
    assert math.isnan(csvfiles.read_export(spark, folder, RAW_SCHEMA).first()["amount"])


def test_second_export_leaves_only_its_own_files(spark, scratch):
    folder = f"{scratch}/out"
    csvfiles.write_csv(spark.createDataFrame([_row("old")] * 9, RAW_SCHEMA).repartition(3), folder)
    csvfiles.write_csv(spark.createDataFrame([_row("new")], RAW_SCHEMA).coalesce(1), folder)
    assert "old" not in _text(folder) and _text(folder).count("new") == 1
    csvfiles.write_csv(spark.createDataFrame([], RAW_SCHEMA), folder)
    assert csvfiles.read_export(spark, folder, RAW_SCHEMA).count() == 0
    assert _text(folder) == HEADER + "\n"
