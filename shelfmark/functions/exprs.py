"""Column expressions shared by the reports and the lending rules.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"


def ts_lit(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; constant-folded and pushed into scans."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (midnights crossed)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def plus_days(ts: Column, days: int) -> Column:
    """``ts`` moved by whole days, keeping the time of day."""
    return F.timestamp_add("DAY", F.lit(days), ts)


def plus_months(ts: Column, months: int) -> Column:
    """``ts`` moved by calendar months, keeping the time and clamping at month end."""
    return F.timestamp_add("MONTH", F.lit(months), ts)


def text_key(col: Column | str) -> Column:
    """Text folded for lookups that ignore case and trailing blanks.

    Leading blanks, inner words and accent forms still count.
    """
    return F.lower(F.rtrim(_col(col)))


def text_matches(col: Column | str, value: str) -> Column:
    """``col`` equals ``value`` ignoring case and trailing blanks."""
    return text_key(col) == text_key(F.lit(value))


def money(value: Decimal | str | Column) -> Column:
    """A ``DECIMAL(10,2)`` value."""
    if isinstance(value, Column):
        return value.cast(MONEY)
    return F.lit(Decimal(str(value))).cast(MONEY)


def paid_label(status: Column | str) -> Column:
    """``Paid`` for a true flag, ``Unpaid`` for false or null."""
    return F.when(_col(status), F.lit("Paid")).otherwise(F.lit("Unpaid"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
