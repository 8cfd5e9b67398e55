"""Daily closes and the daily trend on a weekday calendar.

The backtest's calendar is every Monday to Friday, holidays included, so a
holiday has no close and blanks the five-day moving average on itself and the
next four weekdays.  The calendar spans the earliest to the latest bar session;
its bounds come from a scalar subquery, so no driver round trip and no join
without keys is needed to lay it out per symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revertex.functions.columns import day_sequence, is_weekday
from revertex.params import DEFAULT, StrategyParams


def daily_closes(bars: DataFrame) -> DataFrame:
    """Close of each symbol-session's highest ``bar_idx``; NULL stays NULL."""
    return bars.groupBy("symbol", "session").agg(
        F.max_by("close", "bar_idx").alias("daily_close")
    )


def daily_trend(
    bars: DataFrame, symbols: DataFrame, params: StrategyParams = DEFAULT
) -> DataFrame:
    """One row per symbol of ``symbols`` and calendar weekday: daily_close and daily_sma.

    ``symbols`` holds one row per (already normalised) ticker in column ``symbol``.
    """
    span = bars.agg(F.min("session").alias("a"), F.max("session").alias("b"))
    first, last = span.select("a").scalar(), span.select("b").scalar()
    grid = symbols.select(
        "symbol", F.explode(day_sequence(first, last)).alias("session")
    ).where(is_weekday("session"))
    n = params.trend_window
    wd = Window.partitionBy("symbol").orderBy("session").rowsBetween(-(n - 1), 0)
    full = F.count("daily_close").over(wd) == n
    return grid.join(daily_closes(bars), ["symbol", "session"], "left").select(
        "symbol", "session", "daily_close",
        F.when(full, F.avg("daily_close").over(wd)).alias("daily_sma"),
    )
