"""Scalar expressions over raw feed values.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw statuses that mean "paid", compared after upper-casing and without trimming.
PAID_STATUSES = ("PAID", "PAGO", "APPROVED", "APROVADO", "SETTLED", "LIQUIDADO")

# A plain decimal number: optional sign, digits, optional fraction.
MONEY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def is_paid_status(status: Column) -> Column:
    """True when the upper-cased, untrimmed status is a paid status; NULL for NULL."""
    return F.upper(status).isin(*PAID_STATUSES)


def to_money(value: Column) -> Column:
    """Raw amount text as decimal(18,2), rounded half up; NULL for anything else.

    Comma decimals, words such as ``N/A`` and empty text give NULL rather than
    failing the job, and so let the prior value carry forward.
    """
    trimmed = F.trim(value)
    return F.when(trimmed.rlike(MONEY_PATTERN), trimmed.try_cast("decimal(18,2)"))


def end_of_day_ts(day: Column) -> Column:
    """23:59:59 UTC of a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + 86399)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_iso_seconds(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, truncated to the second.

    Built from the epoch value rather than a session-zone rendering, so the text
    does not depend on the session time zone.
    """
    secs = F.floor(F.unix_micros(ts) / 1_000_000)
    day = F.floor(secs / 86400)
    sod = secs - day * 86400

    def two(x):
        return F.lpad(x.cast("long").cast("string"), 2, "0")

    return F.concat(F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"), F.lit("T"),
                    two(F.floor(sod / 3600)), F.lit(":"), two(F.floor((sod % 3600) / 60)),
                    F.lit(":"), two(sod % 60), F.lit("Z"))


def event_order(ts: Column, event_id: Column, *tie: Column) -> Column:
    """Sort key of events: latest time wins, NULL times lose, ties go to the larger id.

    Rows equal in time and id that still differ are ordered by ``tie`` columns
    (greater value wins, NULL lowest), so the pick never depends on input order.
    """
    return F.struct(ts.isNotNull().alias("has_ts"), ts.alias("ts"), event_id.alias("event_id"),
                    *[c.alias(f"tie{i}") for i, c in enumerate(tie)])
