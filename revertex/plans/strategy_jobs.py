"""Strategy jobs: indicators, daily trend, entry signals and trades from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revertex.functions.columns import dbl
from revertex.operators import daily as od
from revertex.operators import indicators as oi
from revertex.operators import signals as os_
from revertex.operators import trades as ot
from revertex.operators.bar_quality import price_spikes as _price_spikes
from revertex.operators.bar_quality import select_period as _select_period
from revertex.operators.signal_study import zscore_deciles as _zscore_deciles
from revertex.operators.walk_forward import walk_forward as _walk_forward
from revertex.params import DEFAULT, StrategyParams, run_period
from revertex.plans.bar_jobs import clean_bars
from revertex.session import cut_lineage, new_dir, stored
from revertex.sources.tables import Tables
from revertex.sources.universe import universe_ranks


def intraday_indicators(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per-session rolling indicators of every clean bar, stored as a table partitioned by session.

    ``path`` is where the new table goes; by default a folder of its own under the shared folder.
    """
    made = oi.intraday_indicators(clean_bars(spark, data_dir))
    return stored(made, path or new_dir(spark, "intraday_indicators"), "session")


def daily_trend(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Daily close and five-day moving average per listed symbol and weekday, stored as a table."""
    t = Tables(spark, data_dir)
    symbols = universe_ranks(t.universe).select("symbol")
    # The calendar bounds and the closes both read the bars: checkpoint them once.
    made = od.daily_trend(cut_lineage(clean_bars(spark, data_dir)), symbols)
    return stored(made, path or new_dir(spark, "daily_trend"))


def strategy_frame(spark: SparkSession, data_dir: str, params: StrategyParams = DEFAULT,
                   causal: bool = False, side: int = 1, bars: DataFrame | None = None) -> DataFrame:
    """Universe bars with indicators, gates and ``reason``: the input of every trade search."""
    t = Tables(spark, data_dir)
    ranks = universe_ranks(t.universe)
    if bars is None:
        bars = clean_bars(spark, data_dir)
    # The universe bars feed the frame, the daily trend and the session lengths;
    # one checkpoint lets all three read them instead of re-running the ingest.
    ub = cut_lineage(bars.join(ranks, "symbol"))
    daily = od.daily_trend(ub, ranks.select("symbol"), params)
    return os_.signal_frame(ub, daily, params, causal=causal, side=side)


def _signals(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("reason").isNotNull()).select(*os_.SIGNAL_COLUMNS)


def entry_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tradable bar of a listed symbol, classified as a signal or by its first failed gate."""
    return _signals(strategy_frame(spark, data_dir))


def confirm_bars(spark: SparkSession, data_dir: str, k: int = 0) -> DataFrame:
    """Entry signals that also need the z gate on each of the last ``k`` bars."""
    return _signals(strategy_frame(spark, data_dir, DEFAULT.with_(confirm_bars=k)))


def strategy_trades(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The strategy's trades with fixed-notional sizing and no costs, stored as a table."""
    made = ot.strategy_trades(strategy_frame(spark, data_dir), DEFAULT)
    return stored(made, path or new_dir(spark, "strategy_trades"))


def causal_strategy_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose gates read only information available before the entry."""
    return ot.strategy_trades(strategy_frame(spark, data_dir, causal=True), DEFAULT)


def short_side_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mirror-image strategy: short when the z-score is stretched upward."""
    frame = strategy_frame(spark, data_dir, side=-1)
    cols = [c for c in ot.TRADE_COLUMNS if c != "z_score"]
    return ot.strategy_trades(frame, DEFAULT, side=-1).select(*cols)


_EXIT_VARIANT_COLUMNS = [
    "symbol", "session", "entry_idx", "exit_idx", "exit_time", "exit_price", "pnl", "exit_reason",
]


def mean_reversion_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that also exit once the z-score reverts to zero."""
    frame = strategy_frame(spark, data_dir)
    return ot.strategy_trades(frame, DEFAULT, revert_exit=True).select(*_EXIT_VARIANT_COLUMNS)


def time_stop_exits(spark: SparkSession, data_dir: str, hold_bars: int = 30) -> DataFrame:
    """Trades that also close after ``hold_bars`` bars."""
    frame = strategy_frame(spark, data_dir)
    return ot.strategy_trades(frame, DEFAULT, hold_bars=hold_bars).select(*_EXIT_VARIANT_COLUMNS)


DEFAULT_GRID = [
    (z, stop, target)
    for z in (0.5, 0.65, 1.0, 1.5)
    for stop in (0.01, 0.022)
    for target in (0.02, 0.10)
]


def _grid_trades(bars: DataFrame, ranks: DataFrame, grid: list[tuple[float, float, float]],
                 causal: bool = False) -> DataFrame:
    """Trades of every grid row from one indicator frame."""
    ub = cut_lineage(bars.join(ranks, "symbol"))
    daily = od.daily_trend(ub, ranks.select("symbol"))
    loosest = DEFAULT.with_(z_entry=min(z for z, _, _ in grid))
    frame = os_.signal_frame(ub, daily, loosest, causal=causal)
    return ot.grid_trades(frame, grid, DEFAULT.skip_last, DEFAULT.fixed_notional)


def parameter_sweep(spark: SparkSession, data_dir: str,
                    grid: list[tuple[float, float, float]] | None = None) -> DataFrame:
    """Trade outcomes for every (z_entry, stop_pct, target_pct) of ``grid`` in one plan.

    All grid rows, a short literal list, share one scan, one shuffle and one set of windows.
    """
    grid = sorted(set(grid or DEFAULT_GRID))
    ranks = universe_ranks(Tables(spark, data_dir).universe)
    trades = _grid_trades(clean_bars(spark, data_dir), ranks, grid)
    per = trades.groupBy("z_entry", "stop_pct", "target_pct").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count_if(F.col("exit_reason") == "stop").alias("n_stops"),
        F.count_if(F.col("exit_reason") == "target").alias("n_targets"),
        F.count_if(F.col("exit_reason") == "close").alias("n_closes"),
        F.sum("pnl").alias("total_pnl"),
        F.avg(F.when(F.col("pnl").isNotNull(), (F.col("pnl") > 0).cast("double"))).alias("win_rate"),
    )
    grid_df = spark.createDataFrame(grid, "z_entry double, stop_pct double, target_pct double")
    counts = ["n_trades", "n_stops", "n_targets", "n_closes"]
    return grid_df.join(per, ["z_entry", "stop_pct", "target_pct"], "left").select(
        "z_entry", "stop_pct", "target_pct",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("total_pnl", dbl(0.0)).alias("total_pnl"),
        "win_rate",
    )


WALK_GRID = [(z, stop, target) for z in (0.65, 1.5) for stop in (0.02, 0.022) for target in (0.02, 0.10)]


def walk_forward(spark: SparkSession, data_dir: str, n: int = 4,
                 grid: list[tuple[float, float, float]] | None = None) -> DataFrame:
    """Each week's result with the parameters that earned most in the ``n`` weeks before it.

    Trades come from the causal gates, so neither the choice nor the trades look ahead.
    """
    grid = sorted(set(grid or WALK_GRID))
    bars = cut_lineage(clean_bars(spark, data_dir))
    trades = _grid_trades(bars, universe_ranks(Tables(spark, data_dir).universe), grid, causal=True)
    return _walk_forward(trades, bars.select("session"), grid, n)


def period_backtest(spark: SparkSession, data_dir: str, period: str = "JAN",
                    first: str | None = None, last: str | None = None) -> DataFrame:
    """Trades of a named run period; indicators and trend see only the period's bars."""
    a, b = run_period(period)
    first, last = first or a, last or b
    t = Tables(spark, data_dir)
    ranks = universe_ranks(t.universe)
    bars = _select_period(clean_bars(spark, data_dir), ranks, first, last).drop("symbol_rank")
    frame = strategy_frame(spark, data_dir, bars=bars)
    return ot.strategy_trades(frame, DEFAULT).select(
        "symbol", "session", "entry_time", "exit_time", "entry_price", "exit_price",
        "shares", "pnl", "exit_reason",
    )


def zscore_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What bars earn by the session's end, by decile of their z-score."""
    return _zscore_deciles(clean_bars(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str, k: float = 2.0) -> DataFrame:
    """Bars far off their session's price level, and the strategy trades that filled at them."""
    bars = cut_lineage(clean_bars(spark, data_dir))
    return _price_spikes(bars, ot.strategy_trades(strategy_frame(spark, data_dir, bars=bars), DEFAULT), k)
