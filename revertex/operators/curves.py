"""Equity-curve analytics: returns, drawdowns, period returns, risk ratios, resampling.

Curves are keyed by ``portfolio_id``.  A single curve may hold a large share
of all points, so the running computations (previous point, running peak,
running counts, forward fill) are never one window over a whole curve.
Instead each runs per (portfolio, day) and takes a carry-in from the table of
daily summaries, which has one row per portfolio and day and is bounded by the
calendar.  The result is exact: the carry-in of a day is the same running
value an unbroken window would have reached at the end of the previous day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revertex.functions.columns import dbl, minute_floor

P = "portfolio_id"


def load_equity_curves(equity_curves: DataFrame) -> DataFrame:
    """One point per (portfolio, ts); missing equities dropped, the largest of repeats kept."""
    e = F.col("equity")
    return (
        equity_curves.where(e.isNotNull() & ~F.isnan(e))
        .groupBy(P, "ts")
        .agg(F.max("equity").alias("equity"))
    )


# ---------------------------------------------------------------- day-carry helpers

def _with_day(points: DataFrame) -> DataFrame:
    return points.withColumn("_day", F.to_date("ts"))


def previous_point(points: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value at the previous point of the curve."""
    pts = _with_day(points)
    in_day = Window.partitionBy(P, "_day").orderBy("ts")
    last_of_day = pts.groupBy(P, "_day").agg(
        *[F.max_by(c, "ts").alias(f"_last_{c}") for c in cols]
    )
    days = Window.partitionBy(P).orderBy("_day")
    carry = last_of_day.select(
        P, "_day", *[F.lag(f"_last_{c}").over(days).alias(f"_carry_{c}") for c in cols]
    )
    out = pts.join(carry, [P, "_day"])
    first_in_day = F.row_number().over(in_day) == 1
    for c in cols:
        out = out.withColumn(
            f"prev_{c}",
            F.when(first_in_day, F.col(f"_carry_{c}")).otherwise(F.lag(c).over(in_day)),
        )
    return out.drop("_day", *[f"_carry_{c}" for c in cols])


def next_point(points: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``next_<c>`` for each column: its value at the next point of the curve."""
    pts = _with_day(points)
    in_day = Window.partitionBy(P, "_day").orderBy(F.col("ts").desc())
    first_of_day = pts.groupBy(P, "_day").agg(
        *[F.min_by(c, "ts").alias(f"_first_{c}") for c in cols]
    )
    days = Window.partitionBy(P).orderBy("_day")
    carry = first_of_day.select(
        P, "_day", *[F.lead(f"_first_{c}").over(days).alias(f"_carry_{c}") for c in cols]
    )
    out = pts.join(carry, [P, "_day"])
    last_in_day = F.row_number().over(in_day) == 1
    for c in cols:
        out = out.withColumn(
            f"next_{c}",
            F.when(last_in_day, F.col(f"_carry_{c}")).otherwise(F.lag(c).over(in_day)),
        )
    return out.drop("_day", *[f"_carry_{c}" for c in cols])


def running(points: DataFrame, value: str, out: str, how: str = "max") -> DataFrame:
    """Add ``out``: the running ``max`` or ``sum`` of ``value`` up to each point of the curve."""
    agg = {"max": F.max, "sum": F.sum}[how]
    pts = _with_day(points)
    upto = Window.partitionBy(P, "_day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    per_day = pts.groupBy(P, "_day").agg(agg(value).alias("_d"))
    before = Window.partitionBy(P).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(P, "_day", agg("_d").over(before).alias("_carry"))
    within = agg(value).over(upto)
    combined = (F.greatest(within, F.col("_carry")) if how == "max"
                else within + F.coalesce(F.col("_carry"), F.lit(0)))
    return pts.join(carry, [P, "_day"]).withColumn(out, combined).drop("_day", "_carry")


# ---------------------------------------------------------------- point views

def equity_returns(curves: DataFrame) -> DataFrame:
    """Point-to-point returns per curve; the first point and zero bases give no row."""
    prev = previous_point(curves, ["equity"])
    return prev.where(F.col("prev_equity").isNotNull() & (F.col("prev_equity") != 0)).select(
        P, "ts", (F.col("equity") / F.col("prev_equity") - 1).alias("ret")
    )


def drawdown_series(curves: DataFrame) -> DataFrame:
    """Running peak and drawdown at every point; there is no drawdown while the peak is 0."""
    return running(curves, "equity", "peak", "max").select(
        P, "ts", "equity", "peak", F.try_divide(F.col("equity") - F.col("peak"), F.col("peak")).alias("drawdown")
    )


def performance_summary(curves: DataFrame, trading_days: int = 252, minutes_per_day: int = 390) -> DataFrame:
    """Total and annualized return, maximum drawdown and minute-scaled Sharpe per curve.

    A curve that starts at 0 has no return, and one that never leaves 0 no drawdown.
    """
    ends = curves.groupBy(P).agg(
        F.min_by("equity", "ts").alias("_first"),
        F.max_by("equity", "ts").alias("_last"),
        F.greatest(F.datediff(F.to_date(F.max("ts")), F.to_date(F.min("ts"))), F.lit(1)).alias("_days"),
    )
    dd = drawdown_series(curves).groupBy(P).agg(F.min("drawdown").alias("max_drawdown"))
    rets = equity_returns(curves).groupBy(P).agg(
        F.avg("ret").alias("_mean"), F.stddev_samp("ret").alias("_sd")
    )
    scale = math.sqrt(trading_days * minutes_per_day)
    total = F.try_divide(F.col("_last"), F.col("_first")) - 1
    return (
        ends.join(dd, P).join(rets, P, "left")
        .select(
            P,
            total.alias("total_return"),
            (F.pow(1 + total, dbl(trading_days) / F.col("_days")) - 1).alias("annualized_return"),
            "max_drawdown",
            F.when(F.col("_sd") > 0, F.col("_mean") / F.col("_sd") * dbl(scale))
            .otherwise(dbl(0.0)).alias("sharpe"),
        )
    )


def curve_summary(curves: DataFrame, periods: int = 252) -> DataFrame:
    """The five-line post-run summary per curve, with percentages rounded as reported."""
    ends = curves.groupBy(P).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_points"),
        F.min_by("equity", "ts").alias("_first"), F.max_by("equity", "ts").alias("_last"),
    )
    prev = previous_point(curves, ["equity"])
    rets = prev.where(F.col("prev_equity").isNotNull()).withColumn(
        "r", F.try_divide(F.col("equity"), F.col("prev_equity")) - 1
    )
    # Drawdown of the compounded returns, whose running maximum starts at the first return.
    after_first = running(rets.select(P, "ts", "equity"), "equity", "_peak", "max")
    dd = after_first.groupBy(P).agg(F.min(F.try_divide(F.col("equity"), F.col("_peak")) - 1).alias("_mdd"))
    stats = rets.groupBy(P).agg(F.avg("r").alias("_mean"), F.stddev_samp("r").alias("_sd"))
    sharpe = F.when(F.col("_sd") > 0, F.col("_mean") / F.col("_sd") * dbl(math.sqrt(periods)))
    return (
        ends.join(dd, P, "left").join(stats, P, "left")
        .select(
            P, "start_ts", "end_ts", "n_points",
            F.round(100 * (F.try_divide(F.col("_last"), F.col("_first")) - 1), 2).alias("total_return_pct"),
            F.round(100 * F.col("_mdd"), 2).alias("max_drawdown_pct"),
            F.round(sharpe, 3).alias("sharpe"),
        )
    )


def summary_rows(summary: DataFrame) -> DataFrame:
    """The summary as Name and Value rows per portfolio, the layout of the summary file."""
    def s(c):
        return F.col(c).cast("string")
    return summary.select(
        P,
        F.explode(F.array(
            F.struct(F.lit("Start Date").alias("Name"), s("start_ts").alias("Value")),
            F.struct(F.lit("End Date").alias("Name"), s("end_ts").alias("Value")),
            F.struct(F.lit("Total Return (%)").alias("Name"), s("total_return_pct").alias("Value")),
            F.struct(F.lit("Max Drawdown (%)").alias("Name"), s("max_drawdown_pct").alias("Value")),
            F.struct(F.lit("Sharpe Ratio").alias("Name"), s("sharpe").alias("Value")),
        )).alias("kv"),
    ).select(P, "kv.Name", "kv.Value")


# ---------------------------------------------------------------- period views

def period_returns(curves: DataFrame) -> DataFrame:
    """Daily and monthly returns per curve; the first period is measured from the first point."""
    first = curves.groupBy(P).agg(F.min_by("equity", "ts").alias("_first"))
    out = []
    for kind, start in (("day", F.to_date("ts")), ("month", F.trunc(F.to_date("ts"), "month"))):
        ends = curves.groupBy(P, start.alias("period_start")).agg(
            F.max_by("equity", "ts").alias("_end")
        )
        w = Window.partitionBy(P).orderBy("period_start")
        base = F.coalesce(F.lag("_end").over(w), F.col("_first"))
        out.append(
            ends.join(first, P).select(
                P, F.lit(kind).alias("kind"), "period_start",
                (F.try_divide(F.col("_end"), base) - 1).alias("ret"),
            )
        )
    res = out[0].unionByName(out[1])
    return res.withColumn("profitable", F.col("ret") > 0)


def daily_returns(curves: DataFrame) -> DataFrame:
    return period_returns(curves).where(F.col("kind") == "day").select(P, "period_start", "ret")


def annualized_volatility(days: DataFrame, periods: int = 252) -> DataFrame:
    """Sample deviation of daily returns times sqrt(periods); NULL under two days."""
    return days.groupBy(P).agg(
        F.count(F.lit(1)).alias("n_days"),
        (F.stddev_samp("ret") * dbl(math.sqrt(periods))).alias("volatility"),
    )


def sortino(days: DataFrame, periods: int = 252) -> DataFrame:
    """Mean daily return over downside deviation, annualized; NULL without downside."""
    down = F.sqrt(F.avg(F.pow(F.least(F.col("ret"), dbl(0.0)), 2)))
    return days.groupBy(P).agg(
        (F.try_divide(F.avg("ret"), F.nullif(down, dbl(0.0))) * dbl(math.sqrt(periods))).alias("sortino")
    )


def rolling_returns(days: DataFrame, n: int = 21) -> DataFrame:
    """Compounded return over each day and the n - 1 day rows before it."""
    w = Window.partitionBy(P).orderBy("period_start").rowsBetween(-(n - 1), 0)
    return days.select(
        P, "period_start",
        F.when(F.count(F.lit(1)).over(w) == n, F.product(1 + F.col("ret")).over(w) - 1)
        .alias("rolling_ret"),
    )


def with_index(days: DataFrame, index_returns: DataFrame, index_code: str) -> DataFrame:
    """Days with ``iret``, the index's return of the same day, or NULL."""
    idx = (
        index_returns.where((F.col("index_code") == index_code) & F.col("ret").isNotNull())
        .dropDuplicates(["index_code", "session"])
        .select(F.col("session").alias("period_start"), F.col("ret").alias("iret"))
    )
    return days.join(F.broadcast(idx), "period_start", "left")  # one row per trading day


def benchmark_comparison(days: DataFrame, index_returns: DataFrame, index_code: str = "LGX") -> DataFrame:
    """Excess return, correlation and beta of daily returns against an index.

    A portfolio without a day in common with the index has ``n_days`` 0.
    """
    paired = with_index(days, index_returns, index_code).withColumn("ret", F.when(F.col("iret").isNotNull(), F.col("ret")))
    cov = F.covar_samp("ret", "iret")
    sd_r, sd_i = F.stddev_samp("ret"), F.stddev_samp("iret")
    return paired.groupBy(P).agg(
        F.count("iret").alias("n_days"),
        F.avg(F.col("ret") - F.col("iret")).alias("excess_return"),
        F.try_divide(cov, F.nullif(sd_r * sd_i, dbl(0.0))).alias("correlation"),
        F.try_divide(cov, F.nullif(F.var_samp("iret"), dbl(0.0))).alias("beta"),
    )


def drawdown_episodes(curves: DataFrame) -> DataFrame:
    """Each maximal run of points under the running peak: peak, trough, recovery, depth, length."""
    dd = drawdown_series(curves).withColumn("_in", F.col("drawdown") < 0)
    nb = next_point(previous_point(dd, ["ts", "equity", "_in"]), ["ts"])
    starts = nb.withColumn(
        "_start", (F.coalesce("_in", F.lit(False)) & ~F.coalesce(F.col("prev__in"), F.lit(False))).cast("int")
    )
    ids = running(starts, "_start", "_episode", "sum")
    inside = ids.where(F.col("_in"))
    return inside.groupBy(P, "_episode").agg(
        F.min("ts").alias("start_ts"),
        F.min_by("prev_ts", "ts").alias("peak_ts"),
        F.min_by("prev_equity", "ts").alias("peak"),
        F.min_by("ts", F.struct("equity", "ts")).alias("trough_ts"),
        F.min("equity").alias("_trough"),
        F.max_by("next_ts", "ts").alias("end_ts"),
    ).select(
        P, "start_ts", "peak_ts", "peak", "trough_ts",
        (F.try_divide(F.col("_trough"), F.col("peak")) - 1).alias("depth"),
        "end_ts",
        F.datediff(F.to_date("end_ts"), F.to_date("peak_ts")).alias("days"),
    )


def tear_sheet(curves: DataFrame, index_returns: DataFrame, index_code: str = "LGX",
               periods: int = 252) -> DataFrame:
    """One row per curve with the return, risk, drawdown and benchmark statistics."""
    days = daily_returns(curves)
    perf = performance_summary(curves)
    vol = annualized_volatility(days, periods)
    sor = sortino(days, periods)
    months = period_returns(curves).where(F.col("kind") == "month").groupBy(P).agg(
        F.count(F.lit(1)).alias("n_months"), F.count_if("profitable").alias("profitable_months"),
        F.max("ret").alias("best_month"), F.min("ret").alias("worst_month"),
    )
    day_stats = days.groupBy(P).agg(
        F.max("ret").alias("best_day"), F.min("ret").alias("worst_day"),
        F.avg((F.col("ret") > 0).cast("double")).alias("win_day_ratio"),
        F.try_divide(F.avg("ret"), F.nullif(F.stddev_samp("ret"), dbl(0.0))).alias("_dsr"),
    ).withColumn("daily_sharpe", F.col("_dsr") * dbl(math.sqrt(periods))).drop("_dsr")
    episodes = drawdown_episodes(curves).groupBy(P).agg(
        F.count(F.lit(1)).alias("n_drawdowns"), F.max("days").alias("longest_drawdown_days"),
    )
    bench = benchmark_comparison(days, index_returns, index_code)
    calmar = F.try_divide(F.col("annualized_return"), F.nullif(F.abs(F.col("max_drawdown")), dbl(0.0)))
    return (
        perf.join(vol, P, "left").join(sor, P, "left").join(months, P, "left")
        .join(day_stats, P, "left").join(episodes, P, "left").join(bench.drop("n_days"), P, "left")
        .withColumn("calmar", calmar)
    )


#: The standard normal quantile that 5 % of returns stay below.
NORMAL_5_PCT = 1.6448536269514722


def risk_profile(curves: DataFrame, index_returns: DataFrame, index_code: str = "LGX", periods: int = 252) -> DataFrame:
    """Tail and distribution figures of each curve's daily returns, and its alpha against an index.

    Skew and kurtosis are the sample (bias-corrected) ones.  A figure without
    enough days for its formula is NULL.
    """
    days = daily_returns(curves)
    n, ret = F.count("ret"), F.col("ret")
    stats = days.groupBy(P).agg(
        n.alias("n_days"),
        (F.avg(ret) - dbl(NORMAL_5_PCT) * F.stddev_samp(ret)).alias("value_at_risk"),
        F.try_divide(F.skewness(ret) * F.sqrt(n * (n - 1)), n - 2).alias("skew"),
        F.try_divide((n - 1) * ((n + 1) * F.kurtosis(ret) + 6), (n - 2) * (n - 3)).alias("kurtosis"),
    )
    tail = days.join(stats.select(P, "value_at_risk"), P).where(ret < F.col("value_at_risk"))
    shortfall = tail.groupBy(P).agg(F.avg(ret).alias("_tail"))
    depth = drawdown_episodes(curves).groupBy(P).agg(F.avg("depth").alias("_depth"))
    paired = with_index(days, index_returns, index_code).where("ret is not null and iret is not null")
    beta = F.try_divide(F.covar_samp("ret", "iret"), F.nullif(F.var_samp("iret"), dbl(0.0)))
    alpha = paired.groupBy(P).agg((dbl(periods) * (F.avg("ret") - beta * F.avg("iret"))).alias("alpha"))
    return stats.join(shortfall, P, "left").join(depth, P, "left").join(alpha, P, "left").select(
        P, "n_days", "value_at_risk", F.coalesce("_tail", "value_at_risk").alias("expected_shortfall"),
        "skew", "kurtosis", F.coalesce("_depth", dbl(0.0)).alias("avg_drawdown"), "alpha",
    )


def calendar_returns(curves: DataFrame, index_returns: DataFrame, index_code: str = "LGX") -> DataFrame:
    """Each curve's monthly returns by year, and the year's return beside the index's."""
    periods = period_returns(curves)
    month = F.month("period_start")
    months = periods.where(F.col("kind") == "month").groupBy(P, F.year("period_start").alias("year")).agg(
        *[F.max(F.when(month == m, F.col("ret"))).alias(f"m{m:02d}") for m in range(1, 13)],
        F.count_if("profitable").alias("profitable_months"),
    )
    ends = curves.groupBy(P, F.year("ts").alias("year")).agg(
        F.min_by("equity", "ts").alias("_first"), F.max_by("equity", "ts").alias("_last")
    )
    base = F.coalesce(F.lag("_last").over(Window.partitionBy(P).orderBy("year")), F.col("_first"))
    years = ends.select(P, "year", (F.try_divide(F.col("_last"), base) - 1).alias("year_return"))
    days = with_index(periods.where(F.col("kind") == "day"), index_returns, index_code).where("iret is not null")
    index = days.groupBy(P, F.year("period_start").alias("year")).agg((F.product(1 + F.col("iret")) - 1).alias("index_return"))
    return months.join(years, [P, "year"]).join(index, [P, "year"], "left").withColumn(
        "beats_index", F.col("year_return") > F.col("index_return")
    )


def rank_portfolios(perf: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` curves by Sharpe ratio, ties by portfolio id; a distributed top-k."""
    top = perf.orderBy(F.col("sharpe").desc_nulls_last(), F.col(P)).limit(k)
    w = Window.orderBy(F.col("sharpe").desc_nulls_last(), F.col(P))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), P, "sharpe", "total_return", "max_drawdown"
    )


# ---------------------------------------------------------------- resampling

def minute_grid(points: DataFrame, keys: list[str], first_minute: Column, last_minute: Column) -> DataFrame:
    """Per key, every whole minute from ``first_minute`` to ``last_minute`` as (key, _day, minute).

    The grid is laid out per day (at most 1440 minutes each), so no single row
    holds a curve-long array.
    """
    span = points.groupBy(*keys).agg(first_minute.alias("_a"), last_minute.alias("_b"))
    days = span.select(*keys, "_a", "_b", F.explode(F.sequence(
        F.to_date("_a"), F.to_date("_b"), F.expr("INTERVAL 1 DAY"))).alias("_day"))
    day_start = F.col("_day").cast("timestamp_ntz")
    lo = F.greatest(F.lit(0), F.timestamp_diff("MINUTE", day_start, F.col("_a")))
    hi = F.least(F.lit(1439), F.timestamp_diff("MINUTE", day_start, F.col("_b")))
    return days.select(*keys, "_day", F.explode(F.sequence(lo, hi)).alias("_m")).select(
        *keys, "_day", F.timestamp_add("MINUTE", F.col("_m"), day_start).alias("ts")
    )


def forward_fill_minutes(points: DataFrame, keys: list[str], value: str = "equity",
                         order: str = "ts", first_minute: Column | None = None,
                         last_minute: Column | None = None) -> DataFrame:
    """One row per key and whole minute: the value of the latest point before the minute ends.

    Points in the same minute keep the last one (by ``order``).  The fill runs
    per (key, day) with a carry-in of the previous days' last value.
    """
    first_minute = first_minute if first_minute is not None else minute_floor(F.min("ts"))
    last_minute = last_minute if last_minute is not None else minute_floor(F.max("ts"))
    per_minute = points.groupBy(*keys, minute_floor("ts").alias("ts")).agg(
        F.max_by(value, order).alias("_v")
    ).withColumn("_day", F.to_date("ts"))
    day_last = per_minute.groupBy(*keys, "_day").agg(F.max_by("_v", "ts").alias("_dl"))
    grid = minute_grid(points, keys, first_minute, last_minute)
    days = grid.select(*keys, "_day").distinct().join(day_last, [*keys, "_day"], "left")
    prior = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = days.select(*keys, "_day", F.last("_dl", ignorenulls=True).over(prior).alias("_carry"))
    in_day = Window.partitionBy(*keys, "_day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(per_minute, [*keys, "_day", "ts"], "left")
        .join(carry, [*keys, "_day"], "left")
        .select(*keys, "ts", F.coalesce(F.last("_v", ignorenulls=True).over(in_day), F.col("_carry"))
                .alias(value))
    )


def resample_equity(curves: DataFrame) -> DataFrame:
    """Each stored curve as a gap-free one-minute series, forward-filled."""
    return forward_fill_minutes(curves, [P])


__all__ = [
    "load_equity_curves", "equity_returns", "drawdown_series", "performance_summary",
    "curve_summary", "summary_rows", "period_returns", "daily_returns", "annualized_volatility",
    "sortino", "rolling_returns", "benchmark_comparison", "drawdown_episodes", "tear_sheet",
    "rank_portfolios", "forward_fill_minutes", "resample_equity",
]
