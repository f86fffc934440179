"""Parsing of delivered CSV lines against an independent line-by-line implementation of the rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from daytally.sources import csvfiles
from daytally.sources.tables import read_lines
from tests.compare import data_dir

WS = "[ \\t\\n\\x0b\\f\\r]"
AMOUNT = re.compile(f"{WS}*(?:[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN){WS}*")
TS = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)


def split_fields(text):
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if text[j] != ",":
                return None
            i = j + 1
        else:
            j = text.find(",", i)
            part = text[i:] if j < 0 else text[i:j]
            if '"' in part:
                return None
            fields.append(part)
            if j < 0:
                return fields
            i = j + 1


def parse_ts(s):
    m = TS.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, sec, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0), int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if zone in (None, "Z"):
        offset = dt.timedelta(0)
    else:
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if mm > 59 or hh * 60 + mm > 18 * 60:
            return None
        offset = dt.timedelta(hours=hh, minutes=mm) * (1 if zone[0] == "+" else -1)
    return (base - offset).replace(tzinfo=dt.timezone.utc)


def parse_py(line_no, line):
    """('header'|'blank'|'ok'|'reject', values)."""
    if line_no == 1:
        return "header", None
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank", None
    fields = split_fields(text)
    if fields is None or len(fields) != 5:
        return "reject", None
    tid, cid, amount, ts, merchant = [f if f != "" else None for f in fields]
    if amount is not None:
        if not AMOUNT.fullmatch(amount):
            return "reject", None
        amount = float(amount.strip(" \t\n\x0b\f\r"))
    if ts is not None:
        ts = parse_ts(ts)
        if ts is None:
            return "reject", None
    return "ok", (tid, cid, amount, ts, merchant)


# Made-up delivered lines with quoting, counting and conversion edge cases.
ODD_LINES = [
    "id,cust,amount,timestamp,merchant",
    'a1,C1,"1,095.49",2026-03-01T00:00:00Z,M',
    'a2,C1,12.5,2026-03-01T00:00:00Z,"SHOP, UNIT 4"',
    'a3,C1,12.5,2026-03-01T00:00:00Z,"SAY ""HI"""',
    'a4,C1,12.5,2026-03-01T00:00:00Z,"unclosed',
    'a5,C1,12.5,2026-03-01T00:00:00Z,bad"quote',
    "a6,C1, 7.25 ,2026-03-01 10:00:00,M",
    "a7,C1,1e3,2026-03-01,M",
    "a8,C1,NaN,2026-03-01T10:00:00.5+05:30,M",
    "a9,C1,N/A,2026-03-01T10:00:00Z,M",
    "a10,C1,5,2026-02-30T10:00:00Z,M",
    "a11,C1,5,2026-03-01T25:61:00Z,M",
    "a12,C1,5,03/04/2026 10:15,M",
    "a13,C1,5,2026-03-01T10:00:00Z,M,EXTRA",
    "a14,C1,5,2026-03-01T10:00:00Z",
    "a15,,,,\r",
    "\r",
    "",
    "a16,C1,-0,2026-03-01T23:59:59.999999-04:00,M\r",
    "a17,C1,5,2026-03-01T10:00:00+19:00,M",
    'a18,C1,5,2026-03-01T10:00:00Z,""',
    "a19,C1,5,2026-03-01T10:00:00.,M",
    ",C1,5,2026-03-01T10:00:00Z,M",
    '"",",",5,2026-03-01T10:00:00Z,',
]


def check(spark, lines_df):
    classified = csvfiles.parse_lines(lines_df).collect()
    for r in classified:
        kind, values = parse_py(r["line_no"], r["line"])
        if kind in ("header", "blank"):
            assert r["kind"] == kind, r
            continue
        assert r["kind"] == "data", r
        if kind == "reject":
            assert r["reason"] is not None, r
            continue
        assert r["reason"] is None, (r, values)
        got = (r["transaction_id"], r["customer_id"], r["amount"], r["timestamp"], r["merchant"])
        tid, cid, amount, ts, merchant = values
        assert (got[0], got[1], got[4]) == (tid, cid, merchant), r
        assert (got[2] is None and amount is None) or (math.isnan(amount) and math.isnan(got[2])) or got[2] == amount, r
        got_ts = None if got[3] is None else got[3].replace(tzinfo=dt.timezone.utc)
        assert got_ts == ts, (r, ts)
    return len(classified)


def test_parser_matches_rules_on_delivered_lines(spark):
    for scale in ("sf0.01", "odd"):
        assert check(spark, read_lines(spark, data_dir(scale))) > 0


def test_parser_matches_rules_on_odd_lines(spark):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(ODD_LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert check(spark, df) == len(ODD_LINES)
    by_no = {r["line_no"]: r for r in csvfiles.parse_lines(df).collect()}
    assert by_no[2]["reason"] == "bad_amount"
    assert by_no[3]["merchant"] == "SHOP, UNIT 4"
    assert by_no[4]["merchant"] == 'SAY "HI"'
    assert by_no[5]["reason"] == "bad_quoting"
    assert by_no[14]["reason"] == "field_count"
    assert by_no[16]["transaction_id"] == "a15" and by_no[16]["amount"] is None


def test_file_report_accounts_for_every_line(spark):
    report = csvfiles.file_report(csvfiles.parse_lines(read_lines(spark, data_dir("sf0.01")))).collect()
    for r in report:
        assert r["lines"] == 1 + r["blank_lines"] + r["parsed_lines"] + r["rejected_lines"]
        assert r["header_ok"]
