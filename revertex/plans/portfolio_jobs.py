"""Portfolio jobs: sizing, capital rules, cash, marks, equity and diagnostics of the strategy run."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revertex.operators import portfolio as op
from revertex.operators import signals as os_
from revertex.operators import trades as ot
from revertex.functions.columns import dbl
from revertex.operators.curves import forward_fill_minutes, performance_summary
from revertex.operators.daily import daily_trend
from revertex.operators.trade_analytics import REPORT_COLUMNS
from revertex.params import DEFAULT, StrategyParams
from revertex.plans.bar_jobs import clean_bars
from revertex.session import cut_lineage, new_dir
from revertex.sources.files import write_equity_curve, write_trade_reports
from revertex.sources.tables import Tables
from revertex.sources.universe import universe_ranks


@dataclass
class StrategyRun:
    """The shared inputs of the portfolio operators for one data folder."""

    ranks: DataFrame
    bars: DataFrame  # universe bars with symbol_rank
    frame: DataFrame  # gate frame with reason
    trades: DataFrame
    lengths: DataFrame
    sessions: DataFrame  # every session with bars, of any symbol


def strategy_run(spark: SparkSession, data_dir: str, params: StrategyParams = DEFAULT,
                 materialize: bool = True) -> StrategyRun:
    """Universe bars, the gate frame and the trades of one data folder.

    With ``materialize`` (the default) the gate frame, the trades and the
    session lengths are checkpointed to the shared checkpoint folder.  The
    portfolio jobs read the bars, the frame and the trades several times each
    (legs, spans, marks, step times, funnel); one write of the bar-sized frame
    replaces as many recomputations of the ingest, its shuffle and the
    indicator windows, and the later plans start from short lineages.
    """
    t = Tables(spark, data_dir)
    ranks = universe_ranks(t.universe)
    every = clean_bars(spark, data_dir)
    if materialize:
        every = cut_lineage(every)
    sessions = every.select("session").distinct()
    bars = every.join(ranks, "symbol")
    daily = daily_trend(bars, ranks.select("symbol"), params)
    frame = os_.signal_frame(bars, daily, params)
    if materialize:
        frame = cut_lineage(frame)
        bars = frame.select(*bars.columns)
    trades = ot.strategy_trades(frame, params)
    lengths = os_.session_lengths(bars)
    if materialize:
        trades, lengths = cut_lineage(trades), cut_lineage(lengths)
    return StrategyRun(ranks, bars, frame, trades, lengths, sessions)


def cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running cash through every buy and sale of the strategy's trades."""
    run = strategy_run(spark, data_dir)
    return op.cash_ledger(run.trades, run.ranks, DEFAULT.capital)


def mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio equity after every step of every traded session."""
    run = strategy_run(spark, data_dir)
    return op.mark_to_market(run.trades, run.bars, run.lengths, run.ranks, DEFAULT.capital)


def gross_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross exposure and open positions before each step's trades."""
    run = strategy_run(spark, data_dir)
    return op.gross_exposure(run.trades, run.bars, run.lengths)


def position_sizing(spark: SparkSession, data_dir: str, equity: float = 1_000_000.0) -> DataFrame:
    """Volatility-based share counts of the strategy's entries."""
    run = strategy_run(spark, data_dir)
    return op.position_sizing(run.trades, run.frame, equity)


def exposure_cap(spark: SparkSession, data_dir: str, equity: float = 1_000_000.0) -> DataFrame:
    """Orders trimmed to the gross exposure limit, in time then universe order."""
    run = strategy_run(spark, data_dir)
    sized = op.position_sizing(run.trades, run.frame, equity)
    return op.exposure_cap(sized, run.ranks, equity).drop("entry_price")


def cash_admission(spark: SparkSession, data_dir: str, cash: float = 1_000_000.0) -> DataFrame:
    """Orders admitted or rejected against each session's opening cash."""
    run = strategy_run(spark, data_dir)
    capped = op.exposure_cap(op.position_sizing(run.trades, run.frame, cash), run.ranks, cash)
    return op.cash_admission(capped, cash).drop("final_shares", "entry_price")


def max_positions(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    """The first ``n`` entries of each session."""
    run = strategy_run(spark, data_dir)
    return op.max_positions(run.trades, run.ranks, n)


def compound_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-by-session compounding of the strategy's net profit."""
    return op.compound_equity(strategy_run(spark, data_dir).trades, DEFAULT.capital)


def signal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, exit kinds and how many candidate bars each gate rejected."""
    run = strategy_run(spark, data_dir)
    signals = run.frame.where(F.col("reason").isNotNull()).select(*os_.SIGNAL_COLUMNS)
    return op.signal_funnel(signals, run.trades, run.bars, run.lengths)


def strategy_equity_curve(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The run's one-minute equity curve from the seed to the last session's 16:00.

    The curve is also written as a headed ``ts,equity`` CSV under ``out_dir``,
    which must not exist (by default a new folder of the shared checkpoint
    folder); ``read_equity_curve`` reads it back.  One
    task writes it; its size is bounded by the minutes of the run's span.
    """
    run = strategy_run(spark, data_dir)
    curve = cut_lineage(equity_curve_of(run, DEFAULT.capital))
    out_dir = out_dir or new_dir(spark, "strategy_equity_curve")
    write_equity_curve(curve.withColumn("portfolio_id", F.lit("strategy")), out_dir)
    return curve


def equity_curve_of(run: StrategyRun, capital: float) -> DataFrame:
    mtm = op.mark_to_market(run.trades, run.bars, run.lengths, run.ranks, capital)
    legs = op.trade_legs(run.trades, run.ranks)
    points = op.strategy_equity_points(mtm, legs, run.sessions, capital).withColumn(
        "portfolio_id", F.lit("strategy"))
    curve = forward_fill_minutes(
        points.withColumn("_o", F.struct("ts", "seq", "step")), ["portfolio_id"], order="_o")
    return curve.select("ts", "equity")


def _write_run_report(trades: DataFrame, out_dir: str) -> DataFrame:
    """Write the eight report columns of ``trades`` as a headed CSV, and return the trades under those names."""
    named = trades.select(
        "session",
        F.col("entry_time").alias("TimeOfSignal"),
        F.col("symbol").alias("Ticker"),
        F.col("entry_price").alias("EntryPrice"),
        (F.col("entry_price") * dbl(1 - DEFAULT.stop_pct)).alias("StopLoss"),
        (F.col("entry_price") * dbl(1 + DEFAULT.target_pct)).alias("TargetPrice"),
        F.col("pnl").alias("RealizedPnL"),
        F.col("daily_sma").alias("DailySMAValue"),
        F.col("z_score").alias("ZScore"),
        "shares", "exit_time", "exit_price", "exit_reason", "net_pnl",
    )
    spark = trades.sparkSession
    run = F.lit("strategy").alias("portfolio_id")
    write_trade_reports(named.select(run, *REPORT_COLUMNS), spark.range(1).select(run), REPORT_COLUMNS, out_dir)
    return named


def backtest_trade_report(spark: SparkSession, data_dir: str, capital: float = DEFAULT.capital,
                          out_dir: str | None = None) -> DataFrame:
    """The trades a run makes when each session trades on the balance earlier sessions left.

    Entries pass sizing, the exposure cap and cash admission on that balance.  The trade
    report is also written as a headed CSV under ``out_dir``, which must not exist; by
    default it is a new folder under the shared checkpoint folder.
    """
    run = strategy_run(spark, data_dir)
    made = cut_lineage(op.compounded_trades(run.trades, run.frame, run.ranks, capital))
    return _write_run_report(made, out_dir or new_dir(spark, "backtest_trade_report"))


def portfolio_backtest(spark: SparkSession, data_dir: str, params: StrategyParams = DEFAULT,
                       out_dir: str | None = None) -> DataFrame:
    """The full run as one summary table of (section, name, value) rows.

    Signals become trades.  Each session sizes them on the balance that earlier
    sessions left, trims them by the gross exposure cap and admits them against cash;
    costs apply per side.  These are the trades of ``backtest_trade_report``.  From them
    come the cash ledger, the minute equity curve, that curve's headline metrics, the
    trade statistics after costs and the funnel counters.

    The trade report and the curve are written as CSV to ``trade_report`` and
    ``equity_curve`` under ``out_dir``, by default a new folder of the shared folder.
    """
    run = strategy_run(spark, data_dir, params)
    out_dir = out_dir or new_dir(spark, "portfolio_backtest")
    # The orders feed several results below; they are computed once.
    orders = cut_lineage(op.compounded_orders(run.trades, run.frame, run.ranks, params.capital, params))
    final = orders.where(F.col("status") == "admitted").drop("symbol_rank")
    _write_run_report(final, f"{out_dir}/trade_report")
    curve = cut_lineage(equity_curve_of(replace(run, trades=final), params.capital).withColumn("portfolio_id", F.lit("strategy")))
    write_equity_curve(curve, f"{out_dir}/equity_curve")
    perf = performance_summary(curve, params.trading_days, params.minutes_per_day)
    ledger = op.cash_ledger(final, run.ranks, params.capital, params)
    net = F.col("net_pnl")
    trade_rows = final.agg(
        F.count(F.lit(1)).cast("double").alias("trades"),
        F.avg((net > 0).cast("double")).alias("win_rate"),
        F.avg(F.when(net > 0, net)).alias("avg_win"),
        F.avg(F.when(net <= 0, net)).alias("avg_loss"),
        F.sum("net_pnl").alias("net_profit"),
        (F.sum(F.when(net > 0, net)) / -F.sum(F.when(net < 0, net))).alias("profit_factor"),
    )
    low_cash = ledger.agg(F.count_if("low_cash").cast("double").alias("low_cash_legs"),
                          F.min("balance").alias("lowest_cash"))
    signals = run.frame.where(F.col("reason").isNotNull()).select(*os_.SIGNAL_COLUMNS)
    funnel = op.signal_funnel(signals, final, run.bars, run.lengths, params)
    # Orders without a share after sizing or the exposure cap have no status.
    without_cash, admitted = F.count_if(F.col("status").isin("cash_fail", "blocked")), F.count_if(F.col("status") == "admitted")
    entries = run.trades.agg(F.count(F.lit(1)).alias("n")).scalar()
    gate_outs = orders.agg(without_cash.alias("cash_fail"), (entries - admitted - without_cash).alias("size_fail"))
    funnel = (
        funnel.crossJoin(gate_outs)
        .select("counter", F.when(F.col("counter") == "size_fail", F.col("size_fail"))
                .when(F.col("counter") == "cash_fail", F.col("cash_fail"))
                .otherwise(F.col("n")).alias("n"))
    )

    def rows(df: DataFrame, section: str, names: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(section).alias("section"), F.lit(n).alias("name"),
                     F.col(n).cast("double").alias("value"))
            for n in names
        ])).alias("r")).select("r.*")

    return (
        rows(perf, "metric", ["total_return", "annualized_return", "max_drawdown", "sharpe"])
        .unionByName(rows(trade_rows, "trades", ["trades", "win_rate", "avg_win", "avg_loss",
                                                 "net_profit", "profit_factor"]))
        .unionByName(rows(low_cash, "cash", ["low_cash_legs", "lowest_cash"]))
        .unionByName(funnel.select(F.lit("funnel").alias("section"), F.col("counter").alias("name"),
                                   F.col("n").cast("double").alias("value")))
    )
