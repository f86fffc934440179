"""Parsing one delivered CSV line into typed transaction fields with built-in expressions.

Rules:

- A trailing carriage return is removed; a line that is then empty is blank.
- Fields are separated by commas. A field may be wrapped in double quotes, inside which commas
  are literal and a doubled quote stands for one quote. An unquoted field may not contain a
  quote, and a quoted field must end at its closing quote.
- A data line parses when it has exactly five fields and every non-empty field converts; an
  empty field is null.
- amount: an optionally signed decimal number with an optional exponent, or NaN; surrounding
  white space is ignored.
- timestamp: ``yyyy-MM-dd``, optionally followed by ``T`` or a space and ``HH:mm:ss`` with up
  to six fraction digits, then optionally ``Z`` or ``+HH:mm``/``-HH:mm``. A date alone is UTC
  midnight, a time without a zone is UTC, and an offset is converted to the UTC instant.
  Impossible dates or times fail.
- Text fields are kept exactly.

Everything here is a regular expression or a cast evaluated by the JVM, so parsing stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted run with doubled quotes inside, or unquoted text without commas or quotes.
_FIELD = r'("(?:[^"]++|"")*+"|[^,"]*+)'
FIVE_FIELDS = "^" + ",".join([_FIELD] * 5) + r"\z"
ANY_FIELDS = "^" + _FIELD + "(?:," + _FIELD + r")*+\z"
# One field at a time, starting the line or following a comma: splits a line already known to
# match FIVE_FIELDS. The comma is looked behind rather than consumed, so a leading empty field
# (a zero-length match) does not hide the field after it.
FIELD_TOKEN = "(?:^|(?<=,))" + _FIELD

AMOUNT_PATTERN = r"^\s*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\s*\z"
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

FIELD_NAMES = ["transaction_id", "customer_id", "amount", "timestamp", "merchant"]


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^﻿", "")


def unquote(raw: Column) -> Column:
    """Field text with its quotes removed and doubled quotes unescaped; empty text is null."""
    body = F.substring(raw, F.lit(2), F.length(raw) - F.lit(2))
    value = F.when(raw.startswith('"'), F.replace(body, F.lit('""'), F.lit('"'))).otherwise(raw)
    return F.when(value != F.lit(""), value)


def has_five_fields(text: Column) -> Column:
    return F.coalesce(text.rlike(FIVE_FIELDS), F.lit(False))


def is_well_quoted(text: Column) -> Column:
    return F.coalesce(text.rlike(ANY_FIELDS), F.lit(False))


def parse_amount(text: Column) -> Column:
    """Double value of amount text, null when empty or not a number under the rules."""
    return F.when(text.rlike(AMOUNT_PATTERN), F.trim(text).try_cast("double"))


def timestamp_parts(text: Column) -> dict[str, Column]:
    """Pieces of timestamp text that matched the accepted layout (fixed positions)."""
    tail = F.substring(text, 20, 40)
    return {
        "ts_ok": F.coalesce(text.rlike(TIMESTAMP_PATTERN), F.lit(False)),
        "ts_date": F.substring(text, 1, 10),
        "ts_clock": F.substring(text, 12, 8),
        "ts_frac": F.regexp_extract(tail, r"^\.([0-9]{1,6})", 1),
        "ts_zone": F.regexp_extract(tail, r"(Z|[+-][0-9]{2}:[0-9]{2})?\z", 1),
    }


def timestamp_from_parts(ok: Column, date: Column, clock: Column, frac: Column, zone: Column) -> Column:
    """The UTC instant of matched pieces, null for impossible dates, times or offsets."""
    has_clock = clock != F.lit("")
    hour = F.when(has_clock, F.substring(clock, 1, 2).try_cast("int")).otherwise(F.lit(0))
    minute = F.when(has_clock, F.substring(clock, 4, 2).try_cast("int")).otherwise(F.lit(0))
    second = F.when(has_clock, F.substring(clock, 7, 2)).otherwise(F.lit("00"))
    seconds = F.concat(second, F.lit("."), F.rpad(frac, 6, "0")).try_cast("decimal(8,6)")
    offset_minutes = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int")
    utc = zone.isin("", "Z")
    offset_ok = utc | ((offset_minutes <= F.lit(18 * 60)) & (F.substring(zone, 5, 2).try_cast("int") < 60))
    tz = F.when(utc, F.lit("UTC")).otherwise(zone)
    ts = F.try_make_timestamp(
        F.substring(date, 1, 4).try_cast("int"),
        F.substring(date, 6, 2).try_cast("int"),
        F.substring(date, 9, 2).try_cast("int"),
        hour,
        minute,
        seconds,
        F.when(offset_ok, tz).otherwise(F.lit("UTC")),
    )
    return F.when(ok & (second.try_cast("int") < 60) & offset_ok, ts)
