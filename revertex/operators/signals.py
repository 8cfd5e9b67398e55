"""Entry signals: every tradable bar is a signal or fails a named gate.

Gates, in order (the first failure wins):

* ``missing_data`` -- the next bar, where the order would fill, is absent;
* ``price_fail``   -- that bar's open is missing or not above zero;
* ``z_fail``       -- the z-score is missing or above ``-z_entry``;
* ``vol_fail``     -- the 15-bar mean volume is under ``volume_factor`` times
  the session's median volume (or the median is not positive);
* ``trend_fail``   -- the daily close is not above its five-day average;
* ``confirm_fail`` -- the z gate did not hold on each of the last k bars.

Signal bars run from ``skip_first`` to ``max_len - skip_last - 2``, where
``max_len`` is the longest series of any traded symbol that session; sessions
with ``max_len <= min_session_bars`` are not traded.  Symbols line up by row
number, not by time.

By default the trend and volume gates read the same session's final figures,
which is look-ahead.  ``causal=True`` reads the previous calendar weekday's
trend row and median volume instead and fills indicator gaps only forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revertex.functions.columns import dbl, is_valid_price, previous_weekday
from revertex.operators.daily import daily_trend
from revertex.operators.indicators import indicator_frame, session_windows
from revertex.params import DEFAULT, StrategyParams
from revertex.sources.universe import universe_ranks

SIGNAL_COLUMNS = ["symbol", "session", "bar_idx", "z", "exec_price", "exec_ts", "reason"]


def universe_bars(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars of listed tickers only, with each ticker's ``symbol_rank``.

    The ticker list has one row per ticker, so the join broadcasts it.
    """
    return bars.join(universe_ranks(universe), "symbol")


def session_lengths(bars: DataFrame) -> DataFrame:
    """``max_len`` per session: the largest bar count of any symbol that session.

    One row per session, so the result is bounded by the calendar.
    """
    return (
        bars.groupBy("session", "symbol").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("session").agg(F.max("n").alias("max_len"))
    )


def _next_weekday(day) -> Column:
    """The weekday whose previous calendar weekday is ``day``; NULL for a weekend day."""
    dow = F.dayofweek(day)
    return F.when(dow == 6, F.date_add(day, 3)).when(dow.between(2, 5), F.date_add(day, 1))


def gate_frame(
    bars: DataFrame,
    daily: DataFrame,
    params: StrategyParams = DEFAULT,
    causal: bool = False,
) -> DataFrame:
    """Every bar with its indicators, next-bar fill and the inputs of each gate.

    ``bars`` are universe bars (see ``universe_bars``) and ``daily`` the output
    of ``daily_trend``.  All windows run on the (symbol, session) partitioning;
    the per-session ``max_len`` table is bounded by the calendar and broadcast.
    """
    w = session_windows()
    frame = indicator_frame(bars, params, causal=causal)
    if causal:
        prior = Window.partitionBy("symbol").orderBy("session")
        trend = daily.select(
            "symbol", "session",
            F.lag("daily_close").over(prior).alias("trend_close"),
            F.lag("daily_sma").over(prior).alias("trend_sma"),
        )
        medians = (
            bars.groupBy("symbol", "session").agg(F.median("volume").alias("median_volume"))
            .select("symbol", _next_weekday(F.col("session")).alias("session"), "median_volume")
            .where(F.col("session").isNotNull())
        )
        frame = frame.join(medians, ["symbol", "session"], "left")
    else:
        trend = daily.select(
            "symbol", "session",
            F.col("daily_close").alias("trend_close"), F.col("daily_sma").alias("trend_sma"),
        )
        frame = frame.withColumn("median_volume", F.median("volume").over(w["whole"]))

    lengths = F.broadcast(session_lengths(bars))
    return (
        frame.withColumn("exec_price", F.lead("open").over(w["ordered"]))
        .withColumn("exec_ts", F.lead("ts").over(w["ordered"]))
        .withColumn("has_next", F.lead("bar_idx").over(w["ordered"]).isNotNull())
        .join(trend, ["symbol", "session"], "left")
        .join(lengths, "session")
    )


def classify(
    frame: DataFrame,
    params: StrategyParams = DEFAULT,
    side: int = 1,
    z_entry: Column | float | None = None,
    keys: list[str] | None = None,
) -> DataFrame:
    """Add ``reason`` to a ``gate_frame``; NULL outside the tradable bar range.

    ``side=-1`` mirrors the z and trend gates for short entries.  ``z_entry``
    may be a column, so one plan can evaluate several thresholds; ``keys`` then
    names the partition of one parameter set (for the confirmation window).
    """
    keys = keys or ["symbol", "session"]
    thr = dbl(params.z_entry) if z_entry is None else (
        z_entry if isinstance(z_entry, Column) else dbl(z_entry))
    z = F.col("z")
    z_ok = F.coalesce(z <= -thr if side > 0 else z >= thr, F.lit(False))
    m = F.col("median_volume")
    vol_ok = F.coalesce((m > 0) & (F.col("vol15") >= dbl(params.volume_factor) * m), F.lit(False))
    tc, tsma = F.col("trend_close"), F.col("trend_sma")
    trend_ok = F.coalesce(tc > tsma if side > 0 else tc < tsma, F.lit(False))
    k = params.confirm_bars
    if k > 1:
        frame_k = Window.partitionBy(*keys).orderBy("bar_idx").rowsBetween(-(k - 1), 0)
        confirm_ok = (F.count(F.lit(1)).over(frame_k) == k) & (
            F.sum(z_ok.cast("int")).over(frame_k) == k
        )
    else:
        confirm_ok = F.lit(True)

    tradable = (
        (F.col("max_len") > params.min_session_bars)
        & F.col("bar_idx").between(F.lit(params.skip_first), F.col("max_len") - (params.skip_last + 2))
    )
    reason = (
        F.when(~F.col("has_next"), "missing_data")
        .when(~is_valid_price("exec_price"), "price_fail")
        .when(~z_ok, "z_fail")
        .when(~vol_ok, "vol_fail")
        .when(~trend_ok, "trend_fail")
        .when(~confirm_ok, "confirm_fail")
        .otherwise("signal")
    )
    return frame.withColumn("reason", F.when(tradable, reason))


def signal_frame(
    bars: DataFrame,
    daily: DataFrame,
    params: StrategyParams = DEFAULT,
    causal: bool = False,
    side: int = 1,
) -> DataFrame:
    """``gate_frame`` and ``classify`` in one step."""
    return classify(gate_frame(bars, daily, params, causal), params, side)


def entry_signals_from(
    bars: DataFrame, universe: DataFrame, params: StrategyParams = DEFAULT, causal: bool = False
) -> DataFrame:
    """Signal rows of the tradable bars of universe symbols."""
    ub = universe_bars(bars, universe)
    daily = daily_trend(ub, universe_ranks(universe).select("symbol"), params)
    frame = signal_frame(ub, daily, params, causal=causal)
    return frame.where(F.col("reason").isNotNull()).select(*SIGNAL_COLUMNS)
