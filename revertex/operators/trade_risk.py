"""What stood behind logged trades: account value, open positions, market volume, and luck."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revertex.functions.columns import dbl, nan_to_null
from revertex.operators.asof import latest_at
from revertex.operators.curves import running
from revertex.operators.trade_analytics import spanned_bars
from revertex.params import DEFAULT

P = "portfolio_id"


def trade_leverage(trades: DataFrame, curves: DataFrame, cap: float = DEFAULT.max_position_fraction) -> DataFrame:
    """Each trade's size as a share of its portfolio's latest equity at entry, and whether it is above ``cap``.

    A point at the entry time counts.  Without a point, or with an equity that is not
    above zero, there is no leverage.
    """
    bought = trades.select("trade_id", P, "entry_time", (F.col("shares") * F.col("entry_price")).alias("notional"))
    equity = F.col("latest.equity")
    leverage = F.when(equity > 0, F.col("notional") / equity)
    return latest_at(bought, "entry_time", curves, "ts", [P]).select(
        "trade_id", P, "entry_time", F.col("latest.ts").alias("equity_ts"), equity.alias("equity"), "notional",
        leverage.alias("leverage"), (leverage > dbl(cap)).alias("over_cap"),
    )


def peak_positions(trades: DataFrame, limit: int = DEFAULT.max_open_positions) -> DataFrame:
    """The most trades, and the most capital, that each portfolio held at once, and when first.

    A trade is held from its entry up to, but not including, its exit; an open one has no
    exit.  Entries and exits become one change per portfolio and time, and running sums of
    the changes tell what was held.  Capital is summed in decimals, so that exits take out
    exactly what entries brought in.
    """
    capital = F.coalesce((F.col("shares") * F.col("entry_price")).try_cast("decimal(28,8)"), F.lit(0).cast("decimal(28,8)"))
    held = trades.where(F.col("exit_time").isNull() | (F.col("exit_time") > F.col("entry_time"))).withColumn("_c", capital)
    entry = F.struct(F.col("entry_time").alias("ts"), F.lit(1).alias("opened"), F.col("_c").alias("capital"))
    leave = F.struct(F.col("exit_time").alias("ts"), F.lit(-1).alias("opened"), (-F.col("_c")).alias("capital"))
    changes = held.select(P, F.inline(F.array(entry, leave))).where("ts is not null").groupBy(P, "ts").agg(
        F.sum("opened").alias("opened"), F.sum("capital").alias("capital")
    )
    moments = running(running(changes, "opened", "open", "sum"), "capital", "held", "sum").withColumn("held", F.round("held", 2))
    # The least (-figure, ts) pair is the earliest time of the highest figure.
    peaks = moments.groupBy(P).agg(
        F.min(F.struct((-F.col("open")).alias("most"), "ts")).alias("open"),
        F.min(F.struct((-F.col("held")).alias("most"), "ts")).alias("held"),
    )
    max_open = F.coalesce(-F.col("open.most"), F.lit(0)).cast("bigint")
    return trades.select(P).distinct().join(peaks, P, "left").select(
        P, max_open.alias("max_open"), F.col("open.ts").alias("max_open_ts"),
        F.coalesce((-F.col("held.most")).cast("double"), dbl(0.0)).alias("max_capital"), F.col("held.ts").alias("max_capital_ts"),
        (max_open > limit).alias("over_limit"),
    )


def fill_quality(trades: DataFrame, bars: DataFrame, minutes: int = 5) -> DataFrame:
    """Each trade beside the market of its first ``minutes``: its share of the volume, and its price against the average.

    The average price is that of the closes, weighted by volume, over bars with both above zero.
    """
    window = trades.withColumn("exit_time", F.timestamp_add("MINUTE", F.lit(minutes), F.col("entry_time")))
    volume, close = F.col("volume"), F.col("close")
    traded = (volume > 0) & (close > 0)
    market = spanned_bars(window, bars, ["close", "volume"]).groupBy("trade_id").agg(
        F.sum("volume").alias("_volume"),
        F.try_divide(F.sum(F.when(traded, close * volume)), F.sum(F.when(traded, volume))).alias("vwap"),
    )
    total = F.coalesce("_volume", dbl(0.0))
    return trades.join(market, "trade_id", "left").select(
        "trade_id", P, "symbol", total.alias("market_volume"), F.try_divide(F.col("shares"), total).alias("participation"),
        "vwap", (F.try_divide(F.col("entry_price"), F.col("vwap")) - 1).alias("price_gap"),
    )


#: Redrawn totals of each portfolio: the chance below a figure is then off by more than 0.01 in one of millions of cases.
DRAWS = 20_000


def _redrawn(days: pd.DataFrame, draws: int) -> pd.DataFrame:
    """The range of totals when a portfolio's days are drawn anew, days returning after each draw."""
    name, profits = days[P].iloc[0], np.sort(days["profit"].to_numpy())
    pick = np.random.default_rng(zlib.crc32(name.encode()))
    totals = np.concatenate([profits[pick.integers(0, len(profits), (500, len(profits)))].sum(axis=1) for _ in range(draws // 500)])
    low, high = np.quantile(totals, [0.05, 0.95], method="inverted_cdf")
    return pd.DataFrame({P: [name], "low": [low], "high": [high], "p_loss": [(totals < 0).mean()]})


def profit_confidence(trades: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Each portfolio's profit, and the range that 90 % of its totals take when its days are drawn anew.

    Trades are summed per day first, so a task holds one number for each day of a portfolio.
    """
    pnl = nan_to_null("pnl")
    days = trades.where(pnl.isNotNull()).groupBy(P, F.to_date("entry_time").alias("day")).agg(F.sum("pnl").alias("profit"))
    ranges = days.groupBy(P).applyInPandas(
        lambda rows: _redrawn(rows, draws), f"{P} string, low double, high double, p_loss double"
    )
    totals = days.groupBy(P).agg(F.count(F.lit(1)).alias("n_days"), F.sum("profit").alias("total_pnl"))
    return totals.join(ranges, P).select(P, "n_days", "total_pnl", "low", "high", "p_loss")
