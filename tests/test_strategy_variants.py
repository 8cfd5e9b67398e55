"""Variants of the strategy agree with the plain run where their parameters coincide."""

from pyspark.sql import functions as F

from revertex.operators import trades as ot
from revertex.params import DEFAULT
from revertex.plans import strategy_jobs


def test_parameter_sweep_rows_match_single_runs(spark, odd):
    grid = [(0.65, 0.022, 0.10), (1.0, 0.01, 0.02)]
    sweep = {(r["z_entry"], r["stop_pct"], r["target_pct"]): r
             for r in strategy_jobs.parameter_sweep(spark, odd, grid).collect()}
    assert set(sweep) == set(grid)
    for z, stop, target in grid:
        params = DEFAULT.with_(z_entry=z, stop_pct=stop, target_pct=target)
        trades = ot.strategy_trades(strategy_jobs.strategy_frame(spark, odd, params), params)
        agg = trades.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("exit_reason") == "stop").alias("stops"),
            F.count_if(F.col("exit_reason") == "target").alias("targets"),
            F.count_if(F.col("exit_reason") == "close").alias("closes"),
            F.coalesce(F.sum("pnl"), F.lit(0.0)).alias("pnl"),
        ).first()
        row = sweep[(z, stop, target)]
        assert (row["n_trades"], row["n_stops"], row["n_targets"], row["n_closes"]) == (
            agg["n"], agg["stops"], agg["targets"], agg["closes"])
        assert abs(row["total_pnl"] - agg["pnl"]) < 1e-6 * max(1.0, abs(agg["pnl"]))


def test_period_backtest_sees_only_its_period(spark, odd):
    got = strategy_jobs.period_backtest(spark, odd, "JAN")
    assert got.where(~F.col("session").between("2024-01-02", "2024-01-31")).count() == 0
    full = strategy_jobs.period_backtest(spark, odd, "FULL")
    # Inside January both runs see the same bars, so the January trades agree.
    jan = full.where(F.col("session").between("2024-01-02", "2024-01-31"))
    assert got.exceptAll(jan).count() == 0 and jan.exceptAll(got).count() == 0
