"""Indicators, daily trend and entry gates against worked answers and plain loops, on made-up sessions."""

import datetime as dt
import math

import numpy as np
import pytest

from revertex.operators.daily import daily_trend
from revertex.operators.indicators import indicator_frame
from revertex.operators.signals import classify
from revertex.params import DEFAULT

DAY = dt.date(2024, 1, 8)
BARS = "symbol string, session date, bar_idx int, ts timestamp_ntz, open double, high double, low double, close double, volume double, ms_of_day long"


def session(spark, rows, day=DAY):
    """Bars from (high, low, close, volume), one a minute."""
    start = dt.datetime.combine(day, dt.time(9, 30))
    made = [("AAA", day, i, start + dt.timedelta(minutes=i), c, h, low, c, v, (570 + i) * 60_000) for i, (h, low, c, v) in enumerate(rows)]
    return spark.createDataFrame(made, BARS)


def indicators(spark, rows):
    return indicator_frame(session(spark, rows)).orderBy("bar_idx").collect()


def test_first_zscore_needs_fifteen_closes(spark):
    made = indicators(spark, [(float(c), float(c), float(c), 1.0) for c in range(1, 16)])
    assert [r.z for r in made[:14]] == [None] * 14
    assert made[14].roll_mean == 8 and round(made[14].roll_std, 6) == 4.320494 and round(made[14].z, 6) == 1.620185


def test_flat_prices_and_a_gap(spark):
    flat = indicators(spark, [(5.0, 5.0, 5.0, 1.0)] * 20)
    assert {r.roll_std for r in flat} == {1e-4} and [r.z for r in flat[14:]] == [0.0] * 6
    assert indicators(spark, [(100.0, 100.0, 100.0, 1.0), (106.0, 104.0, 105.0, 1.0)])[1].tr == 6


def test_a_weekday_without_bars_blanks_the_average_for_five(spark):
    days = [DAY + dt.timedelta(days=k) for k in range(19) if k % 7 < 5]
    closes = {d: float(i) for i, d in enumerate(days) if i != 6}
    bars = [("AAA", d, 0, dt.datetime.combine(d, dt.time(10)), c, c, c, c, 1.0, 36_000_000) for d, c in closes.items()]
    trend = daily_trend(spark.createDataFrame(bars, BARS), spark.createDataFrame([("AAA",)], "symbol string"))
    made = [r.daily_sma for r in trend.orderBy("session").collect()]
    assert made == [None] * 4 + [2.0, 3.0] + [None] * 5 + [9.0, 10.0, 11.0, 12.0]


def present(values):
    return [v for v in values if v is not None]


def filled(values, floor):
    known, last = present(values), None
    out = []
    for v in values:
        last = v if v is not None else last
        out.append(max(abs(last if last is not None else known[0] if known else floor), floor))
    return out


def by_loop(rows):
    close = [r[2] for r in rows]
    means, stds, volumes, ranges, ratios, returns, carried = [], [], [], [], [], [], None
    for i, (high, low, c, _) in enumerate(rows):
        frame = close[max(0, i - 14) : i + 1]
        full = len(present(frame)) == 15
        means.append(sum(frame) / 15 if full else None)
        deviation = math.sqrt(sum((x - means[-1]) ** 2 for x in frame) / 15) if full else None
        stds.append(deviation or None)
        known = present([r[3] for r in rows[max(0, i - 14) : i + 1]])
        volumes.append(sum(known) / len(known) if known else None)
        before = close[i - 1] if i and close[i - 1] is not None else c
        pairs = [(high, low), (high, before), (low, before)]
        ranges.append(max((abs(a - b) for a, b in pairs if a is not None and b is not None), default=None))
        last = present(ranges[max(0, i - 13) : i + 1])
        atr = sum(last) / len(last) if last else 1e-4
        ratios.append((atr, atr / c if c else None))
        now = c if c is not None else carried
        returns.append(now / carried - 1 if carried and now is not None else 0.0)
        carried = now
    stds, volatility = filled(stds, 1e-4), filled([r for _, r in ratios], 1e-4)
    z = [(c - m) / s if c is not None and m is not None else None for c, m, s in zip(close, means, stds)]
    return list(zip(returns, means, stds, z, volumes, [a for a, _ in ratios], volatility))


@pytest.mark.parametrize("missing", [0.0, 0.04])
def test_indicators_equal_a_loop(spark, missing):
    pick = np.random.default_rng(11)
    close = 50 + np.cumsum(pick.normal(0, 0.2, 120))
    rows = [(c + 0.3, c - 0.2, c, float(v)) for c, v in zip(close.tolist(), pick.integers(1, 900, 120))]
    rows = [tuple(None if pick.random() < missing else x for x in r) for r in rows]
    for r, want in zip(indicators(spark, rows), by_loop(rows)):
        got = (r.ret, r.roll_mean, r.roll_std, r.z, r.vol15, r.atr, r.volatility)
        assert all((g is None) == (w is None) and (g is None or math.isclose(g, w, rel_tol=1e-7, abs_tol=1e-9)) for g, w in zip(got, want))


def gate(rows, i, k, length):
    """The reason of bar ``i``, by the order of the gates."""
    z, vol, median, close, sma, price = rows[i]
    if length <= 9 or not 3 <= i <= length - 7:
        return None
    low = [r[0] is not None and r[0] <= -0.65 for r in rows]
    checks = [
        ("missing_data", i + 1 < len(rows)), ("price_fail", price is not None and price > 0), ("z_fail", low[i]),
        ("vol_fail", median is not None and median > 0 and vol is not None and vol >= 0.35 * median),
        ("trend_fail", close is not None and sma is not None and close > sma),
        ("confirm_fail", k < 2 or (i + 1 >= k and all(low[i - k + 1 : i + 1]))),
    ]
    return next((name for name, passed in checks if not passed), "signal")


@pytest.mark.parametrize("k", [0, 3])
def test_gates_equal_a_loop(spark, k):
    pick = np.random.default_rng(12)
    choose = lambda *values: values[pick.integers(len(values))]
    sessions = {}
    for d, (n, length) in enumerate([(60, 60), (60, 66), (50, 60), (9, 9), (300, 300)]):
        sessions[DAY + dt.timedelta(days=d)] = length, [
            (choose(-0.65, -0.65, -2.0, -0.6499, -1.0, None), choose(35.0, 34.9, 80.0, 80.0, None), choose(100.0, 100.0, 100.0, 0.0, None),
             choose(11.0, 11.0, 10.0, None), choose(10.0, 10.0, None), choose(5.0, 5.0, 5.0, 0.0, None)) for _ in range(n)
        ]
    rows = [("AAA", d, i, *r, i + 1 < len(own), length) for d, (length, own) in sessions.items() for i, r in enumerate(own)]
    frame = spark.createDataFrame(
        rows, "symbol string, session date, bar_idx int, z double, vol15 double, median_volume double, trend_close double, "
        "trend_sma double, exec_price double, has_next boolean, max_len long")
    made = {(r.session, r.bar_idx): r.reason for r in classify(frame, DEFAULT.with_(confirm_bars=k)).collect()}
    want = {(d, i): gate(own, i, k, length) for d, (length, own) in sessions.items() for i in range(len(own))}
    assert made == want
    assert {"signal", "z_fail", "vol_fail", "trend_fail", "price_fail", None} | ({"confirm_fail"} if k else set()) <= set(want.values())
