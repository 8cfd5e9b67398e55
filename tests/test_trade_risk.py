"""Account value, peak positions and luck of logged trades, on made-up trades with worked answers."""

import datetime as dt
from bisect import bisect_right
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from revertex.operators import trade_risk
from revertex.operators.asof import latest_at
from revertex.sources.tables import TRADE_LOG


def at(hour, minute=0, day=2):
    return dt.datetime(2024, 1, day, hour, minute)


def trade(k, run, entry, leave, price=10.0, shares=1, pnl=0.0):
    return (k, run, "AAA", entry, leave, price, price, shares, pnl, 0.0, 0.0, "close")


def test_latest_point_equals_bisect(spark):
    pick = np.random.default_rng(4)
    start = dt.datetime(2024, 1, 1, 22)
    times = [start + dt.timedelta(minutes=int(m)) for m in pick.integers(0, 6000, 900)]
    points = sorted({(k, t) for k, t in zip(pick.choice(["a", "b"], 300).tolist(), times)} | {(None, times[0])}, key=str)
    rows = [(k, t, i) for i, (k, t) in enumerate(zip(pick.choice(["a", "b", "c", None], 600, p=[0.6, 0.2, 0.1, 0.1]).tolist(), times[300:]))]
    rows += [(k, t, 1000 + i) for i, (k, t) in enumerate(points) if k]  # a point at the very time counts
    made = latest_at(spark.createDataFrame(rows, "run string, t timestamp_ntz, id long"), "t",
                     spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(points)], "run string, ts timestamp_ntz, v long"), "ts", ["run"])
    for r in made.collect():
        own = sorted((t, i) for i, (k, t) in enumerate(points) if k == r.run and k is not None)
        place = bisect_right([t for t, _ in own], r.t)
        assert (None if r.latest is None else (r.latest.ts, r.latest.v)) == (own[place - 1] if place else None)
    assert made.count() == len(rows)


def test_leverage_follows_the_latest_equity(spark):
    curve = spark.createDataFrame([("r", at(10), 100_000.0), ("r", at(10, 5), 50_000.0), ("z", at(9), 0.0)], "portfolio_id string, ts timestamp_ntz, equity double")
    log = [trade(1, "r", at(10, 4), None, 40.0, 100), trade(2, "r", at(10, 5), None, 40.0, 100), trade(3, "r", at(9), None), trade(4, "z", at(9), None)]
    made = trade_risk.trade_leverage(spark.createDataFrame(log, TRADE_LOG), curve).orderBy("trade_id").collect()
    assert [(r.equity, r.leverage, r.over_cap) for r in made] == [(100_000.0, 0.04, False), (50_000.0, 0.08, True), (None, None, None), (0.0, None, None)]


def test_peak_positions(spark):
    log = [trade(1, "r", at(10), at(10, 30), 5.0), trade(2, "r", at(10, 10), at(10, 20), 0.1, 3), trade(3, "r", at(10, 20), at(11), 7.0)]
    log += [trade(4, "never", at(10), at(10)), trade(5, "open", at(15, day=3), None, 2.0), trade(6, "open", at(9, day=5), None, 2.5)]
    made = {r.portfolio_id: tuple(r)[1:] for r in trade_risk.peak_positions(spark.createDataFrame(log, TRADE_LOG), limit=1).collect()}
    assert made == {
        "r": (2, at(10, 10), 12.0, at(10, 20), True), "never": (0, None, 0.0, None, False),
        "open": (2, at(9, day=5), 4.5, at(9, day=5), True),
    }


def test_confidence_range_against_the_exact_distribution(spark):
    profits = {"r": [-300, -100, 50, 50, 120, 400], "one": [7], "even": [-1, 1]}
    log = [trade(i, run, at(10, day=2 + d), None, pnl=float(p) + 5 * k) for run, days in profits.items() for d, p in enumerate(days) for i, k in ((d, 1), (d, -1))]
    log = [(i, *t[1:]) for i, t in enumerate(log)] + [trade(999, "r", at(10), None, pnl=float("nan"))]
    made = trade_risk.profit_confidence(spark.createDataFrame(log, TRADE_LOG)).collect()
    assert {r.portfolio_id for r in made} == profits.keys()
    for r in made:
        days = [2 * p for p in profits[r.portfolio_id]]
        totals = Counter({0: 1.0})
        for _ in days:
            stepped = Counter()
            for t, p in totals.items():
                for d in days:
                    stepped[t + d] += p / len(days)
            totals = stepped

        def below(x, own=totals):
            return sum(p for t, p in own.items() if t < x)

        assert (r.n_days, r.total_pnl) == (len(days), sum(days))
        assert below(r.low) <= 0.06 and below(r.low + 1e-6) >= 0.04 and below(r.high) <= 0.96 and below(r.high + 1e-6) >= 0.94
        assert abs(r.p_loss - below(0)) <= 0.02


def test_market_of_the_first_minutes(spark):
    bars = [("AAA", dt.date(2024, 1, 2), i, at(10, i), c, v, (600 + i) * 60_000) for i, (c, v) in enumerate([(10.0, 100.0), (11.0, None), (0.0, 50.0), (12.0, 100.0), (13.0, 1.0), (99.0, 9.0)])]
    table = spark.createDataFrame(bars, "symbol string, session date, bar_idx int, ts timestamp_ntz, close double, volume double, ms_of_day long")
    log = spark.createDataFrame([trade(1, "r", at(10), None, 11.0, 25), trade(2, "r", at(12), at(13))], TRADE_LOG)
    first, second = trade_risk.fill_quality(log, table.withColumn("open", F.lit(1.0))).orderBy("trade_id").collect()
    vwap = (1000 + 1200 + 13) / 201
    assert (first.market_volume, first.participation) == (251.0, 25 / 251) and abs(first.vwap - vwap) < 1e-12
    assert abs(first.price_gap - (11 / vwap - 1)) < 1e-12 and tuple(second)[3:] == (0.0, None, None, None)
