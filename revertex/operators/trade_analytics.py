"""Analytics of logged trades: costs, statistics, histograms, report tables.

A re-exported trade repeats its whole row, so every view first keeps one row
per ``trade_id``.  Per-portfolio and per-symbol results are plain partial
aggregations; "first n per portfolio" views use a ranking window with a limit,
which Spark evaluates as a per-task group limit before the shuffle, so a hot
portfolio never ships all of its trades to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revertex.functions.columns import dbl, is_valid_price, nan_to_null, normalize_symbol


def unique_trades(trade_log: DataFrame) -> DataFrame:
    """One row per ``trade_id``, symbol trimmed and upper-cased."""
    return trade_log.dropDuplicates(["trade_id"]).withColumn("symbol", normalize_symbol("symbol"))


def trade_costs(trades: DataFrame, fee_pct: float = 0.0002, slippage_pct: float = 0.0005) -> DataFrame:
    """Per-side percentage fee and slippage: buy cost, sale proceeds and profit after costs."""
    side = fee_pct + slippage_pct
    buy = F.col("shares") * F.col("entry_price") * dbl(1 + side)
    sell = F.col("shares") * F.col("exit_price") * dbl(1 - side)
    return trades.where(F.col("exit_price").isNotNull()).select(
        "trade_id", "portfolio_id",
        buy.alias("buy_cost"), sell.alias("proceeds"), (sell - buy).alias("net_pnl"),
    )


def per_share_costs(trades: DataFrame, commission: float = 0.001, slippage: float = 0.01) -> DataFrame:
    """Fixed commission and slippage per share on each side."""
    cost = F.col("shares") * dbl(2.0) * dbl(commission + slippage)
    gross = (F.col("exit_price") - F.col("entry_price")) * F.col("shares")
    return trades.where(F.col("exit_price").isNotNull()).select(
        "trade_id", "portfolio_id", cost.alias("cost"), gross.alias("gross_pnl"),
        (gross - cost).alias("net_pnl"),
    )


def trade_markers(trades: DataFrame) -> DataFrame:
    """Entry and exit points of closed trades, for per-ticker charts."""
    closed = trades.where(F.col("exit_time").isNotNull() & F.col("exit_price").isNotNull())
    return closed.select(
        "trade_id", "symbol",
        F.explode(F.array(
            F.struct(F.lit("entry").alias("kind"), F.col("entry_time").alias("ts"),
                     F.col("entry_price").alias("price")),
            F.struct(F.lit("exit").alias("kind"), F.col("exit_time").alias("ts"),
                     F.col("exit_price").alias("price")),
        )).alias("m"),
    ).select("trade_id", "m.kind", "symbol", "m.ts", "m.price")


def trade_stats(trades: DataFrame) -> DataFrame:
    """Count, win rate, average win and loss before costs; zero profit counts as a loss."""
    win = F.col("pnl") > 0
    return (
        trades.where(F.col("pnl").isNotNull())
        .groupBy("portfolio_id")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.count_if(win).alias("wins"),
            F.avg(F.when(win, F.col("pnl"))).alias("avg_win"),
            F.avg(F.when(~win, F.col("pnl"))).alias("avg_loss"),
            F.sum("pnl").alias("total_pnl"),
        )
        .select("portfolio_id", "n_trades", "wins",
                (F.col("wins") / F.col("n_trades")).alias("win_rate"),
                "avg_win", "avg_loss", "total_pnl")
    )


def profit_factor(trades: DataFrame) -> DataFrame:
    """Gross profit over gross loss per portfolio; NULL without losses."""
    pnl = F.col("pnl")
    return (
        trades.where(pnl.isNotNull())
        .groupBy("portfolio_id")
        .agg(
            F.coalesce(F.sum(F.when(pnl > 0, pnl)), dbl(0.0)).alias("gross_profit"),
            F.coalesce(F.abs(F.sum(F.when(pnl < 0, pnl))), dbl(0.0)).alias("gross_loss"),
        )
        .withColumn("profit_factor", F.try_divide(F.col("gross_profit"),
                                                  F.nullif(F.col("gross_loss"), dbl(0.0))))
    )


def pnl_histogram(trades: DataFrame, bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins of trade profit per portfolio, empty bins included.

    The bounds are one row per portfolio.  A bin is found arithmetically and
    then checked against its own edges, so every profit lands in exactly the
    bin whose [bin_lo, bin_hi) holds it; the top edge belongs to the last bin.
    """
    pnl = trades.where(F.col("pnl").isNotNull()).select("portfolio_id", "pnl")
    bounds = pnl.groupBy("portfolio_id").agg(F.min("pnl").alias("lo0"), F.max("pnl").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    bounds = bounds.select(
        "portfolio_id",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)

    def edge(b):
        return F.col("lo") + (b - 1) * F.col("w")

    guess = F.floor((F.col("pnl") - F.col("lo")) / F.col("w")).cast("int") + 1
    b = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    b = F.when(F.col("pnl") < edge(b), b - 1).when(F.col("pnl") >= edge(b + 1), b + 1).otherwise(b)
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counts = pnl.join(bounds, "portfolio_id").groupBy("portfolio_id", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = bounds.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["portfolio_id", "bin"], "left").select(
        "portfolio_id", "bin",
        edge(F.col("bin")).alias("bin_lo"), (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def traded_symbols(trades: DataFrame, n: int = 32) -> DataFrame:
    """The first ``n`` traded tickers per portfolio in code-point order, with trade counts."""
    per = trades.groupBy("portfolio_id", "symbol").agg(F.count(F.lit(1)).alias("n_trades"))
    w = Window.partitionBy("portfolio_id").orderBy("symbol")
    return per.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def first_trades(trades: DataFrame, n: int = 40) -> DataFrame:
    """The first ``n`` closed trades per portfolio in exit order."""
    w = Window.partitionBy("portfolio_id").orderBy("exit_time", "trade_id")
    return (
        trades.where(F.col("exit_time").isNotNull())
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("portfolio_id", "position", "trade_id", "symbol", "entry_time", "exit_time",
                "entry_price", "exit_price", "pnl")
    )


def symbol_performance(trades: DataFrame) -> DataFrame:
    """Per-ticker results across all portfolios."""
    pnl = F.col("pnl")
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count(pnl).alias("closed"),
        F.sum(pnl).alias("total_pnl"),
        F.try_divide(F.count_if(pnl > 0).cast("double"), F.nullif(F.count(pnl), F.lit(0)))
        .alias("win_rate"),
        F.avg("pnl_pct").alias("avg_pnl_pct"),
        F.count_distinct("portfolio_id").alias("n_portfolios"),
    )


SUBTOTAL_COLUMNS = ["portfolio_id", "symbol", "month", "exit_reason"]


def profit_subtotals(trades: DataFrame) -> DataFrame:
    """Profit by portfolio, ticker, month of entry and exit reason, with every subtotal up to the grand total.

    ``level`` names the columns that a row keeps; the others are totalled and null.  So a
    missing exit reason, a group of its own, stays apart from the total over all reasons.
    Trades are summed per finest group first, and the subtotals add up these sums.
    """
    pnl = nan_to_null("pnl")
    month = F.trunc(F.to_date("entry_time"), "month").alias("month")
    groups = trades.select("portfolio_id", "symbol", month, "exit_reason", pnl.alias("pnl")).groupBy(*SUBTOTAL_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.count("pnl").alias("closed"), F.count_if(F.col("pnl") > 0).alias("wins"), F.sum("pnl").alias("pnl")
    )
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in SUBTOTAL_COLUMNS])
    closed = F.sum("closed")
    return groups.cube(*SUBTOTAL_COLUMNS).agg(
        level.alias("level"), F.sum("n").alias("n_trades"), closed.alias("closed"), F.coalesce(F.sum("pnl"), dbl(0.0)).alias("total_pnl"),
        F.try_divide(F.sum("wins"), closed).alias("win_rate"),
    ).select("level", *SUBTOTAL_COLUMNS, "n_trades", "closed", "total_pnl", "win_rate").where("n_trades > 0")


def exit_reason_summary(trades: DataFrame) -> DataFrame:
    """Counts and profit by exit kind per portfolio; a missing kind is 'unknown'."""
    return trades.groupBy(
        "portfolio_id", F.coalesce("exit_reason", F.lit("unknown")).alias("exit_reason")
    ).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.coalesce(F.sum("pnl"), dbl(0.0)).alias("total_pnl"),
        F.avg("pnl_pct").alias("avg_pnl_pct"),
    )


DEFAULT_PROBABILITIES = (0.05, 0.25, 0.5, 0.75, 0.95)


def approx_pnl_quantiles(trades: DataFrame, probabilities=DEFAULT_PROBABILITIES,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate profit quantiles per portfolio from a mergeable sketch.

    The rank error of ``percentile_approx`` is at most n / accuracy; the sketch
    has a fixed size, so a portfolio of any size aggregates map-side.
    """
    probs = [float(p) for p in probabilities]
    agg = (
        trades.where(F.col("pnl").isNotNull())
        .groupBy("portfolio_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("pnl", F.array(*[dbl(p) for p in probs]), accuracy).alias("qs"),
        )
    )
    return agg.select(
        "portfolio_id",
        F.explode(F.arrays_zip(F.array(*[dbl(p) for p in probs]).alias("p"), F.col("qs").alias("q")))
        .alias("z"),
        "n",
    ).select("portfolio_id", F.col("z.p").alias("p"), "n", F.col("z.q").alias("q"))


def trade_report(trades: DataFrame, daily: DataFrame, stop_pct: float = 0.022,
                 target_pct: float = 0.10) -> DataFrame:
    """The eight-column trade report of closed trades, with stop, target and the day's SMA."""
    sma = daily.select(F.col("symbol").alias("Ticker"), F.col("session").alias("_d"),
                       F.col("daily_sma").alias("DailySMAValue"))
    closed = trades.where(F.col("exit_time").isNotNull()).select(
        "portfolio_id", "trade_id",
        F.col("entry_time").alias("TimeOfSignal"),
        F.col("symbol").alias("Ticker"),
        F.col("entry_price").alias("EntryPrice"),
        (F.col("entry_price") * dbl(1 - stop_pct)).alias("StopLoss"),
        (F.col("entry_price") * dbl(1 + target_pct)).alias("TargetPrice"),
        F.col("pnl").alias("RealizedPnL"),
        F.to_date("entry_time").alias("_d"),
        F.col("z_score").alias("ZScore"),
    )
    return closed.join(sma, ["Ticker", "_d"], "left").select(
        "portfolio_id", "trade_id", "TimeOfSignal", "Ticker", "EntryPrice", "StopLoss",
        "TargetPrice", "RealizedPnL", "DailySMAValue", "ZScore",
    )


REPORT_COLUMNS = ["TimeOfSignal", "Ticker", "EntryPrice", "StopLoss", "TargetPrice",
                  "RealizedPnL", "DailySMAValue", "ZScore"]


def spanned_bars(trades: DataFrame, bars: DataFrame, columns: list[str], bucket_minutes: int = 30) -> DataFrame:
    """Each closed trade with ``columns`` of every bar of its entry day from its entry to before its exit.

    An interval join: trades and bars meet on (symbol, session, time bucket),
    each trade listing the buckets its holding interval touches, and the exact
    ``entry_time <= ts < exit_time`` test runs after the equi-join.  No trade
    is paired with bars outside the buckets it spans.
    """
    width = bucket_minutes * 60_000
    held = trades.where(F.col("exit_time") > F.col("entry_time")).select(
        "trade_id", "symbol", "entry_time", "exit_time", "entry_price", "shares",
        F.to_date("entry_time").alias("session"),
    )
    midnight = F.col("session").cast("timestamp_ntz")
    start = F.timestamp_diff("MILLISECOND", midnight, F.col("entry_time"))
    end = F.least(F.timestamp_diff("MILLISECOND", midnight, F.col("exit_time")), F.lit(24 * 3_600_000 - 1))
    spans = held.select("*", F.explode(F.sequence(F.floor(start / width), F.floor(end / width))).alias("bucket"))
    keyed_bars = bars.select("symbol", "session", "ts", *columns, F.floor(F.col("ms_of_day") / width).alias("bucket"))
    return spans.join(keyed_bars, ["symbol", "session", "bucket"]).where(
        (F.col("ts") >= F.col("entry_time")) & (F.col("ts") < F.col("exit_time"))
    )


def position_marks(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Each closed logged trade with every clean bar it spans, valued at that bar's open."""
    mark = F.when(is_valid_price("open"), F.col("open")).otherwise(F.col("entry_price"))
    return spanned_bars(trades, bars, ["bar_idx", "open"]).select(
        "trade_id", "bar_idx", "ts", mark.alias("mark"), (F.col("shares") * mark).alias("value")
    )


def trade_excursions(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """How far each closed trade's price ran above and below its entry while it was held, and when.

    A ticker-day's bars travel as one array, which a minute-bar session bounds, so a
    trade meets them in one row and is never copied per bar.
    """
    high, low = (F.when(is_valid_price(c), F.col(c)) for c in ("high", "low"))
    per_day = bars.groupBy("symbol", "session").agg(F.collect_list(
        F.struct("ts", F.greatest(high, low).alias("top"), F.least(high, low).alias("bottom"))
    ).alias("_bars"))
    closed = trades.where(F.col("exit_time").isNotNull()).select(
        "trade_id", "portfolio_id", "symbol", "entry_price", "entry_time", "exit_time", F.to_date("entry_time").alias("session")
    )
    held = F.filter("_bars", lambda b: (b["ts"] >= F.col("entry_time")) & (b["ts"] < F.col("exit_time")))
    # The least (price, ts) pair is the earliest time of the extreme price; the top is negated for that.
    best = F.transform("_held", lambda b: F.when(b["top"].isNotNull(), F.struct((-b["top"]).alias("price"), b["ts"].alias("ts"))))
    worst = F.transform("_held", lambda b: F.when(b["bottom"].isNotNull(), F.struct(b["bottom"].alias("price"), b["ts"].alias("ts"))))
    reached = closed.join(per_day, ["symbol", "session"], "left").withColumn("_held", held).select(
        "trade_id", "portfolio_id", "symbol", "entry_price", F.when(F.col("_held").isNotNull(), F.size("_held")).cast("bigint").alias("n"),
        F.array_min(best).alias("best"), F.array_min(worst).alias("worst"),
    )
    return reached.select(
        "trade_id", "portfolio_id", "symbol", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_bars"),
        (F.try_divide(-F.col("best.price"), F.col("entry_price")) - 1).alias("best_pct"), F.col("best.ts").alias("best_ts"),
        (F.try_divide(F.col("worst.price"), F.col("entry_price")) - 1).alias("worst_pct"), F.col("worst.ts").alias("worst_ts"),
    )


def audit_trade_log(trades: DataFrame, bars: DataFrame, curves: DataFrame) -> DataFrame:
    """One row per logged trade and check that it fails; sound trades give none.

    * ``no_bar``: its symbol has no bar at the entry time
    * ``entry_price``: no such bar opens within half a cent of the entry price
    * ``exit_time``: it closes before its entry, or on another date
    * ``pnl``: the profit is more than a cent off what prices and shares give
    * ``repeated``: the portfolio entered the symbol more than once that date
    * ``no_curve``: its portfolio has no equity curve
    """
    day = F.to_date("entry_time")
    entries = bars.select("symbol", F.col("ts").alias("entry_time"), F.col("open").alias("_open"), F.lit(1).alias("_bar"))
    near = F.abs(F.col("_open") - F.col("entry_price")) <= 0.005
    matched = trades.select("trade_id", "symbol", "entry_time", "entry_price").join(entries, ["symbol", "entry_time"], "left")
    found = matched.groupBy("trade_id").agg(F.count("_bar").alias("_bars"), F.coalesce(F.max(near), F.lit(False)).alias("_near"))
    same_day = trades.groupBy("portfolio_id", "symbol", day.alias("_day")).agg(F.count(F.lit(1)).alias("_entries"))
    known = curves.select("portfolio_id").distinct().withColumn("_curve", F.lit(True))
    off = nan_to_null(F.abs(F.col("pnl") - (F.col("exit_price") - F.col("entry_price")) * F.col("shares")))
    checks = {
        "no_bar": F.col("_bars") == 0,
        "entry_price": (F.col("_bars") > 0) & ~F.col("_near"),
        "exit_time": (F.col("exit_time") < F.col("entry_time")) | (F.to_date("exit_time") != day),
        "pnl": off > 0.01,
        "repeated": F.col("_entries") > 1,
        "no_curve": F.col("_curve").isNull(),
    }
    failed = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))
    return (
        trades.withColumn("_day", day).join(found, "trade_id")
        .join(same_day, ["portfolio_id", "symbol", "_day"], "left").join(known, "portfolio_id", "left")
        .select("trade_id", F.explode(failed).alias("failed_check"), "portfolio_id", "symbol")
    )
