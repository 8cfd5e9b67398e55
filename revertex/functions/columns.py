"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def dbl(x: float) -> Column:
    """A double literal (SQL text such as 0.35 would be a decimal)."""
    return F.lit(float(x)).cast("double")


def is_valid_price(c) -> Column:
    """A fill or mark price must exist and be above zero; never NULL."""
    return F.coalesce(col_(c) > 0, F.lit(False))


def normalize_symbol(c) -> Column:
    """Ticker as compared across inputs: surrounding white space dropped, upper case."""
    return F.upper(F.trim(col_(c)))


def at_time_of_day(day, hours: int, minutes: int = 0) -> Column:
    """``day`` (a DATE) at the given wall-clock time, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MINUTE", F.lit(hours * 60 + minutes), col_(day).cast("timestamp_ntz"))


def minutes_since_epoch(ts) -> Column:
    """Whole minutes from 1970-01-01 00:00 to a TIMESTAMP_NTZ, floored; zone-free."""
    return F.timestamp_diff("MINUTE", epoch_ntz(), col_(ts))


def minute_floor(ts) -> Column:
    """Start of the whole minute holding ``ts`` (TIMESTAMP_NTZ stays TIMESTAMP_NTZ)."""
    return F.timestamp_add("MINUTE", minutes_since_epoch(ts), epoch_ntz())


def fill_gaps(x, window: Window, whole: Window, floor: float, backward: bool = True) -> Column:
    """Forward fill, then backward fill, then a constant; then absolute value and a floor.

    ``window`` is the ordered partition up to the current row and ``whole`` the
    whole ordered partition: only leading gaps are left to fill backward, and their
    next value is the partition's first.  ``backward=False`` skips
    the backward fill, so no value depends on a later row.
    """
    x = col_(x)
    filled = F.last(x, ignorenulls=True).over(window)
    if backward:
        filled = F.coalesce(filled, F.first(x, ignorenulls=True).over(whole))
    return F.greatest(F.abs(F.coalesce(filled, dbl(floor))), dbl(floor))


def previous_weekday(day) -> Column:
    """The calendar weekday before ``day``: Friday for a Monday."""
    day = col_(day)
    # dayofweek: Sunday 1 ... Saturday 7.
    dow = F.dayofweek(day)
    return F.date_sub(day, F.when(dow == 2, 3).when(dow == 1, 2).otherwise(1))


def day_sequence(first, last) -> Column:
    """Array of every date from ``first`` to ``last``; empty when last < first."""
    first, last = col_(first), col_(last)
    days = F.sequence(first, F.greatest(first, last), F.expr("INTERVAL 1 DAY"))
    return F.when(last >= first, days).otherwise(F.array().cast("array<date>"))


def is_weekday(day) -> Column:
    """Monday to Friday."""
    return F.dayofweek(col_(day)).between(2, 6)
