"""Jobs over logged trades of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revertex.operators import trade_analytics as ta
from revertex.operators import trade_risk as tr
from revertex.operators.curves import load_equity_curves
from revertex.operators.daily import daily_trend
from revertex.plans.bar_jobs import clean_bars
from revertex.session import cut_lineage, new_dir
from revertex.sources.files import write_trade_reports
from revertex.sources.tables import Tables
from revertex.sources.universe import universe_ranks


def logged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.unique_trades(Tables(spark, data_dir).trade_log)


def trade_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.trade_costs(logged_trades(spark, data_dir))


def per_share_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.per_share_costs(logged_trades(spark, data_dir))


def trade_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.trade_markers(logged_trades(spark, data_dir))


def trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.trade_stats(logged_trades(spark, data_dir))


def pnl_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.pnl_histogram(logged_trades(spark, data_dir))


def profit_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.profit_factor(logged_trades(spark, data_dir))


def traded_symbols(spark: SparkSession, data_dir: str, n: int = 32) -> DataFrame:
    return ta.traded_symbols(logged_trades(spark, data_dir), n)


def first_trades(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    return ta.first_trades(logged_trades(spark, data_dir), n)


def symbol_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.symbol_performance(logged_trades(spark, data_dir))


def exit_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.exit_reason_summary(logged_trades(spark, data_dir))


def approx_pnl_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ta.approx_pnl_quantiles(logged_trades(spark, data_dir))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    # The calendar bounds and the closes both read the bars: checkpoint them once.
    return daily_trend(cut_lineage(clean_bars(spark, data_dir)), universe_ranks(t.universe).select("symbol"))


def trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-column trade report of every closed logged trade."""
    return ta.trade_report(logged_trades(spark, data_dir), _daily(spark, data_dir))


def trade_report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the trade report as one headed CSV per portfolio and return the report.

    ``out_dir`` defaults to a new folder under the session's shared checkpoint
    folder.  Every portfolio of the log gets a file, header-only when it has
    no closed trades.
    """
    report = trade_report(spark, data_dir)
    out_dir = out_dir or new_dir(spark, "trade_reports")
    write_trade_reports(report, logged_trades(spark, data_dir), ta.REPORT_COLUMNS, out_dir)
    return report


def traded_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing daily closes of every ticker a run traded (within its first 32)."""
    symbols = ta.traded_symbols(logged_trades(spark, data_dir)).select("symbol").distinct()
    return (
        _daily(spark, data_dir).join(symbols, "symbol", "left_semi")
        .where(F.col("daily_close").isNotNull())
        .select("symbol", "session", "daily_close")
    )


def position_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged trades paired with each clean bar they span."""
    return ta.position_marks(logged_trades(spark, data_dir), clean_bars(spark, data_dir))


def trade_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best and worst price of each logged trade while it was held."""
    return ta.trade_excursions(logged_trades(spark, data_dir), clean_bars(spark, data_dir))


def audit_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks that logged trades fail against the bars, the curves and the strategy's rules."""
    curves = load_equity_curves(Tables(spark, data_dir).equity_curves)
    return ta.audit_trade_log(logged_trades(spark, data_dir), clean_bars(spark, data_dir), curves)


def profit_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged profit by portfolio, ticker, month and exit reason, with all subtotals."""
    return ta.profit_subtotals(logged_trades(spark, data_dir))


def trade_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account value behind each logged trade at entry, and whether the size limit was kept."""
    return tr.trade_leverage(logged_trades(spark, data_dir), load_equity_curves(Tables(spark, data_dir).equity_curves))


def peak_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most positions and capital that each logged run held at once."""
    return tr.peak_positions(logged_trades(spark, data_dir))


def fill_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged trade beside what the market traded in its first minutes."""
    return tr.fill_quality(logged_trades(spark, data_dir), clean_bars(spark, data_dir))


def profit_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each logged run's profit could be luck."""
    return tr.profit_confidence(logged_trades(spark, data_dir))
