"""Streaming jobs over inputs the tests land themselves, compared with the batch results."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from revertex.operators.curves import load_equity_curves
from revertex.plans import bar_jobs
from revertex.session import checkpoint_root
from revertex.sources.bar_table import BarTable, deliveries
from revertex.sources.tables import EQUITY_CURVES, Tables
from revertex.streaming.bar_ingest import start_bar_ingest
from revertex.streaming.equity_monitor import EquityMonitor, monitor_of, start_equity_monitor


def fresh_root(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def brute_monitor(points):
    """Pure-Python monitor of a list of (portfolio, ts, equity)."""
    clean = {}
    for pid, ts, eq in points:
        if eq is None or eq != eq:
            continue
        clean[(pid, ts)] = max(eq, clean.get((pid, ts), eq))
    out = {}
    for pid in {p for p, _ in clean}:
        series = sorted((ts, eq) for (p, ts), eq in clean.items() if p == pid)
        peak, worst = float("-inf"), 0.0
        for _, eq in series:
            peak = max(peak, eq)
            worst = min(worst, (eq - peak) / peak)
        last_ts, last_eq = series[-1]
        top = max(eq for _, eq in series)
        out[pid] = (last_ts, last_eq, top, last_eq / top - 1, worst, worst < -0.05)
    return out


def test_equity_monitor_accepts_late_and_out_of_order_points(spark):
    t0 = dt.datetime(2024, 1, 2, 9, 30)
    # Made-up curves for the test: a dip, a late higher point, a repeated time and a NaN.
    pts = [("a", t0 + dt.timedelta(minutes=i), v) for i, v in enumerate([100.0, 104.0, 90.0, 95.0, 99.0])]
    pts += [("b", t0 + dt.timedelta(days=1, minutes=i), v) for i, v in enumerate([50.0, 49.0, 51.0])]
    pts += [("a", t0 + dt.timedelta(minutes=1), 110.0), ("b", t0, float("nan")), ("b", t0, 55.0)]
    df = spark.createDataFrame(pts, EQUITY_CURVES).withColumn("_k", F.pmod(F.xxhash64("ts", "equity"), F.lit(3)))
    root = fresh_root(spark, "monitor")
    for k in (2, 0, 1):
        df.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(f"{root}/in")
    start_equity_monitor(spark, f"{root}/in", f"{root}/state", f"{root}/ckpt").awaitTermination()
    got = {r["portfolio_id"]: tuple(r)[1:] for r in EquityMonitor(spark, f"{root}/state").read().collect()}
    want = brute_monitor(pts)
    assert set(got) == set(want)
    for pid, row in want.items():
        for g, w in zip(got[pid], row):
            assert g == w or abs(g - w) < 1e-12


def test_equity_monitor_restarts_without_doubling(spark, odd):
    t = Tables(spark, odd)
    root = fresh_root(spark, "monitor-restart")
    eq = t.equity_curves.withColumn("_k", F.pmod(F.xxhash64("portfolio_id", "ts"), F.lit(4)))
    for k in (0, 1):
        eq.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(f"{root}/in")
    start_equity_monitor(spark, f"{root}/in", f"{root}/state", f"{root}/ckpt").awaitTermination()
    for k in (2, 3):
        eq.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(f"{root}/in")
    start_equity_monitor(spark, f"{root}/in", f"{root}/state", f"{root}/ckpt").awaitTermination()
    want = monitor_of(load_equity_curves(t.equity_curves))
    got = EquityMonitor(spark, f"{root}/state").read()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_bar_ingest_stream_equals_batch_ingest_with_redeliveries(spark, odd):
    t = Tables(spark, odd)
    root = fresh_root(spark, "ingest")
    day = F.to_date("modified_ts")
    first = t.bar_files.agg(F.min(day)).first()[0]
    batch = F.floor(F.datediff(day, F.lit(first)) / 5)
    delivered = deliveries(t.minute_bars, t.bar_files.withColumn("_b", batch)).cache()
    batches = [r[0] for r in delivered.select("_b").distinct().orderBy("_b").collect()]
    half = len(batches) // 2
    for b in batches[:half] + batches[:1]:
        delivered.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(f"{root}/in")
    start_bar_ingest(spark, f"{root}/in", f"{root}/table", f"{root}/ckpt").awaitTermination()
    # Restart after a stop with the rest of the deliveries.
    for b in batches[half:]:
        delivered.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(f"{root}/in")
    start_bar_ingest(spark, f"{root}/in", f"{root}/table", f"{root}/ckpt").awaitTermination()
    got = BarTable(spark, f"{root}/table").read()
    want = bar_jobs.ingest_bars(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_entry_alerts_equal_causal_trade_entries(spark, odd):
    from revertex.plans import strategy_jobs
    from revertex.sources.universe import universe_ranks
    from revertex.streaming.entry_alerts import EntryAlerts, start_entry_alerts

    root = fresh_root(spark, "alerts")
    bars = bar_jobs.ingest_bars(spark, odd).withColumn(
        "_chunk", F.concat(F.col("session").cast("string"),
                           F.when(F.col("ms_of_day") < 45_900_000, "a").otherwise("b"))).cache()
    for c in [r[0] for r in bars.select("_chunk").distinct().orderBy("_chunk").collect()]:
        bars.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(f"{root}/in")
    ranks = universe_ranks(Tables(spark, odd).universe)
    start_entry_alerts(spark, f"{root}/in", ranks, f"{root}/state", f"{root}/ckpt",
                       files_per_trigger=4).awaitTermination()
    got = EntryAlerts(spark, f"{root}/state", ranks).read().select(
        "symbol", "session", "signal_idx", "z", "entry_price", "entry_time")
    want = strategy_jobs.causal_strategy_trades(spark, odd).select(
        "symbol", "session", (F.col("entry_idx") - 1).alias("signal_idx"), F.col("z_score").alias("z"),
        "entry_price", "entry_time")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
