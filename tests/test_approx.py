"""Approximate quantiles stay within their rank error and return actual values."""

import bisect
import math

from revertex.plans import bar_jobs, trade_log_jobs


def rank_ok(values, q, target):
    """``q`` is one of ``values`` and some rank of it lies within max(1, 0.01 n) of ``target``."""
    values = sorted(values)
    n = len(values)
    if q not in values:
        return False
    lo, hi = bisect.bisect_left(values, q) + 1, bisect.bisect_right(values, q)
    tol = max(1.0, 0.01 * n)
    return lo - tol <= target <= hi + tol


def test_approx_session_median_volume(spark, odd):
    got = {(r["symbol"], r["session"]): r for r in bar_jobs.approx_session_median_volume(spark, odd).collect()}
    vols = {}
    for r in bar_jobs.ingest_bars(spark, odd).select("symbol", "session", "volume").collect():
        if r["volume"] is not None:
            vols.setdefault((r["symbol"], r["session"]), []).append(r["volume"])
    assert set(got) == set(vols)
    for key, v in vols.items():
        assert got[key]["n"] == len(v)
        assert rank_ok(v, got[key]["approx_median"], len(v) / 2)


def test_approx_pnl_quantiles(spark, odd):
    trades = trade_log_jobs.logged_trades(spark, odd).where("pnl IS NOT NULL").select("portfolio_id", "pnl")
    pnl = {}
    for r in trades.collect():
        pnl.setdefault(r["portfolio_id"], []).append(r["pnl"])
    rows = trade_log_jobs.approx_pnl_quantiles(spark, odd).collect()
    assert {(r["portfolio_id"], r["p"]) for r in rows} == {
        (p, x) for p in pnl for x in (0.05, 0.25, 0.5, 0.75, 0.95)}
    for r in rows:
        v = pnl[r["portfolio_id"]]
        assert r["n"] == len(v)
        assert rank_ok(v, r["q"], r["p"] * len(v)), (r, len(v))
        assert not math.isnan(r["q"])
