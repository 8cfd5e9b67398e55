"""The weekly choice of parameters against a loop over made-up trades."""

import datetime as dt
import random

from revertex.operators.walk_forward import walk_forward
from revertex.plans import strategy_jobs
from revertex.plans.strategy_jobs import WALK_GRID

MONDAY = dt.date(2024, 1, 1)


def test_each_week_trades_the_best_row_of_the_weeks_before(spark):
    rnd = random.Random(3)
    # Week 5 has no session; weeks 0 and 8 have sessions without trades.
    sessions = [MONDAY + dt.timedelta(days=7 * w + d) for w in range(10) if w != 5 for d in range(5)]
    trades = [(*rnd.choice(WALK_GRID), s, rnd.choice([-20.0, 5.0, 5.001, 30.0, None]))
              for s in sessions for _ in range(4) if (s - MONDAY).days // 7 not in (0, 8)]
    got = walk_forward(
        spark.createDataFrame(trades, "z_entry double, stop_pct double, target_pct double, session date, pnl double"),
        spark.createDataFrame([(s,) for s in sessions], "session date"), WALK_GRID, n=2).orderBy("week_start").collect()

    def of(row, weeks):
        return [t[4] or 0.0 for t in trades if t[:3] == row and (t[3] - MONDAY).days // 7 in weeks]

    want = []
    for w in (1, 2, 3, 4, 6, 7, 8, 9):
        train = {row: round(sum(of(row, (w - 2, w - 1))), 2) for row in WALK_GRID}
        best = min(WALK_GRID, key=lambda row: (-train[row], row))
        test = of(best, (w,))
        want.append((MONDAY + dt.timedelta(days=7 * w), *best, train[best], len(test), round(sum(test), 6)))
    assert [(*r[:6], round(r[6], 6)) for r in map(tuple, got)] == want


def test_default_row_of_the_grid_makes_the_causal_trades(spark, sf001):
    """With a grid of one row, a week's result is that of the causal trades."""
    rows = strategy_jobs.walk_forward(spark, sf001, grid=[(0.65, 0.022, 0.10)]).collect()
    trades = strategy_jobs.causal_strategy_trades(spark, sf001).select("session", "pnl").collect()
    assert rows
    for r in rows:
        pnl = [t["pnl"] or 0.0 for t in trades if 0 <= (t["session"] - r["week_start"]).days < 7]
        assert r["n_trades"] == len(pnl) and abs(r["test_pnl"] - sum(pnl)) < 1e-6
