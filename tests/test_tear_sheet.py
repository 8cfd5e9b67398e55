"""The tear sheet against pandas computations over the same clean curves."""

import math

import numpy as np

from revertex.plans import curve_jobs


def test_tear_sheet_matches_pandas(spark, odd):
    curves = curve_jobs.load_equity_curves(spark, odd).toPandas()
    got = {r["portfolio_id"]: r for r in curve_jobs.tear_sheet(spark, odd).collect()}
    assert set(got) == set(curves["portfolio_id"])
    for pid, c in curves.groupby("portfolio_id"):
        c = c.sort_values("ts")
        day_end = c.groupby(c["ts"].dt.date)["equity"].last()
        prev = day_end.shift(1)
        prev.iloc[0] = c["equity"].iloc[0]
        ret = day_end / prev - 1
        row = got[pid]
        assert math.isclose(row["volatility"], ret.std(ddof=1) * math.sqrt(252), rel_tol=1e-9)
        down = np.sqrt(np.mean(np.minimum(ret, 0) ** 2))
        assert math.isclose(row["sortino"], ret.mean() / down * math.sqrt(252), rel_tol=1e-9)
        assert math.isclose(row["best_day"], ret.max(), rel_tol=1e-12)
        assert math.isclose(row["worst_day"], ret.min(), rel_tol=1e-12)
        assert math.isclose(row["win_day_ratio"], (ret > 0).mean(), rel_tol=1e-12)
        total = c["equity"].iloc[-1] / c["equity"].iloc[0] - 1
        assert math.isclose(row["total_return"], total, rel_tol=1e-12)
        peak = c["equity"].cummax()
        assert math.isclose(row["max_drawdown"], ((c["equity"] - peak) / peak).min(), rel_tol=1e-9)
        months = c.groupby(c["ts"].dt.to_period("M"))["equity"].last()
        assert row["n_months"] == len(months)
