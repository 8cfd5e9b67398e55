"""Jobs over stored equity curves of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revertex.operators import curves as oc
from revertex.session import cut_lineage, new_dir
from revertex.sources.files import read_equity_curve, write_equity_curve, write_name_value
from revertex.sources.tables import Tables


def load_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, one-point-per-time curves per portfolio."""
    return oc.load_equity_curves(Tables(spark, data_dir).equity_curves)


def equity_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.equity_returns(load_equity_curves(spark, data_dir))


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.drawdown_series(load_equity_curves(spark, data_dir))


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.performance_summary(load_equity_curves(spark, data_dir))


SUMMARY_NAMES = ["Start Date", "End Date", "Total Return (%)", "Max Drawdown (%)", "Sharpe Ratio"]


def equity_curve_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five-line post-run summary of each curve, also written as a Name,Value CSV per curve.

    ``out_dir`` defaults to a new folder under the session's shared checkpoint folder.
    """
    summary = oc.curve_summary(load_equity_curves(spark, data_dir))
    out_dir = out_dir or new_dir(spark, "curve_summaries")
    write_name_value(oc.summary_rows(summary), out_dir, SUMMARY_NAMES)
    return summary


def export_equity_curves(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every clean curve as a ``ts,equity`` CSV per portfolio, and return the rows read back.

    ``out_dir`` must not exist; by default it is a new folder under the shared checkpoint folder.
    """
    out_dir = out_dir or new_dir(spark, "equity_curves")
    write_equity_curve(load_equity_curves(spark, data_dir), out_dir)
    return read_equity_curve(spark, out_dir)


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.period_returns(load_equity_curves(spark, data_dir))


def annualized_volatility(spark: SparkSession, data_dir: str, periods: int = 252) -> DataFrame:
    return oc.annualized_volatility(oc.daily_returns(load_equity_curves(spark, data_dir)), periods)


def sortino(spark: SparkSession, data_dir: str, periods: int = 252) -> DataFrame:
    return oc.sortino(oc.daily_returns(load_equity_curves(spark, data_dir)), periods)


def rolling_returns(spark: SparkSession, data_dir: str, n: int = 21) -> DataFrame:
    return oc.rolling_returns(oc.daily_returns(load_equity_curves(spark, data_dir)), n)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.drawdown_episodes(load_equity_curves(spark, data_dir))


def benchmark_comparison(spark: SparkSession, data_dir: str, index_code: str = "LGX") -> DataFrame:
    t = Tables(spark, data_dir)
    days = oc.daily_returns(oc.load_equity_curves(t.equity_curves))
    return oc.benchmark_comparison(days, t.index_returns, index_code)


def tear_sheet(spark: SparkSession, data_dir: str, index_code: str = "LGX") -> DataFrame:
    t = Tables(spark, data_dir)
    return oc.tear_sheet(oc.load_equity_curves(t.equity_curves), t.index_returns, index_code)


def risk_profile(spark: SparkSession, data_dir: str, index_code: str = "LGX") -> DataFrame:
    """Value at risk, expected shortfall, skew, kurtosis, mean drawdown and alpha of each curve."""
    return oc.risk_profile(load_equity_curves(spark, data_dir), Tables(spark, data_dir).index_returns, index_code)


def calendar_returns(spark: SparkSession, data_dir: str, index_code: str = "LGX") -> DataFrame:
    """Monthly returns of each curve by year, with the year's return against an index."""
    return oc.calendar_returns(load_equity_curves(spark, data_dir), Tables(spark, data_dir).index_returns, index_code)


def resample_equity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every curve by the minute, also written as a headed CSV of time and equity per curve."""
    made = cut_lineage(oc.resample_equity(load_equity_curves(spark, data_dir)))
    write_equity_curve(made, out_dir or new_dir(spark, "minute_curves"))
    return made


def rank_portfolios(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return oc.rank_portfolios(performance_summary(spark, data_dir), k)
