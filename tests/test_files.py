"""Per-portfolio CSV outputs: one headed file each, header-only without trades, exact round trip."""

import datetime as dt
import glob
import uuid

from pyspark.sql import functions as F

from revertex.plans import curve_jobs, trade_log_jobs
from revertex.session import checkpoint_root
from revertex.sources.tables import Tables


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_equity_curve_csv_round_trip(spark, odd):
    back = curve_jobs.export_equity_curves(spark, odd, fresh(spark, "curves"))
    want = curve_jobs.load_equity_curves(spark, odd)
    assert back.exceptAll(want).isEmpty() and want.exceptAll(back).isEmpty()


def test_trade_reports_one_headed_file_per_portfolio(spark, odd):
    out = fresh(spark, "reports")
    report = trade_log_jobs.trade_report_export(spark, odd, out)
    portfolios = {r[0] for r in Tables(spark, odd).trade_log.select("portfolio_id").distinct().collect()}
    folders = {p.split("portfolio_id=")[1].rstrip("/") for p in glob.glob(f"{out}/portfolio_id=*/")}
    assert folders == portfolios
    for p in portfolios:
        files = glob.glob(f"{out}/portfolio_id={p}/*.csv")
        assert len(files) == 1
        lines = open(files[0]).read().splitlines()
        assert lines[0] == "TimeOfSignal,Ticker,EntryPrice,StopLoss,TargetPrice,RealizedPnL,DailySMAValue,ZScore"
        assert len(lines) - 1 == report.where(F.col("portfolio_id") == p).count()


def test_curve_summary_file_rows_in_order(spark, odd):
    out = fresh(spark, "summary")
    curve_jobs.equity_curve_analysis(spark, odd, out)
    for f in glob.glob(f"{out}/portfolio_id=*/*.csv"):
        names = [ln.split(",")[0] for ln in open(f).read().splitlines()]
        assert names == ["Name", *curve_jobs.SUMMARY_NAMES]
