"""Cash, marks, exposure, counters and the minute curve of two made-up sessions, against plain loops."""

import datetime as dt
from types import SimpleNamespace

import pytest

from revertex.operators import portfolio as op
from revertex.plans.portfolio_jobs import equity_curve_of

FRIDAY, MONDAY = dt.date(2024, 1, 5), dt.date(2024, 1, 8)
RANKS = {"AAA": 1, "BBB": 0, "CCC": 2}
LENGTH = 24
CAPITAL = 10_000.0
#: symbol, session, entry bar, exit bar, shares, entry and exit price, reason
TRADES = [
    ("AAA", FRIDAY, 5, 9, 10, 100.0, 103.0, "target"), ("BBB", FRIDAY, 9, LENGTH - 5, 20, 50.0, 49.0, "close"),
    ("CCC", FRIDAY, 9, 12, 5, 20.0, 18.0, "stop"), ("AAA", MONDAY, 4, LENGTH - 5, 90, 105.0, 104.0, "close"),
]


def opening(symbol, session, i):
    """The open of a bar; one is missing and one is 0."""
    if (symbol, session, i) in {("AAA", FRIDAY, 7), ("BBB", FRIDAY, 11)}:
        return None if symbol == "AAA" else 0.0
    return {"AAA": 100.0, "BBB": 50.0, "CCC": 20.0}[symbol] + i / 4 + (session == MONDAY)


def minute(session, i):
    return dt.datetime.combine(session, dt.time(9, 30)) + dt.timedelta(minutes=i)


@pytest.fixture(scope="module")
def run(spark):
    bars = [(s, RANKS[s], d, i, minute(d, i), opening(s, d, i)) for s in RANKS for d in (FRIDAY, MONDAY) for i in range(LENGTH)]
    trades = [(s, d, i, j, n, a, b, why, (b - a) * n) for s, d, i, j, n, a, b, why in TRADES]
    return SimpleNamespace(
        ranks=spark.createDataFrame(list(RANKS.items()), "symbol string, symbol_rank int"),
        bars=spark.createDataFrame(bars, "symbol string, symbol_rank int, session date, bar_idx int, ts timestamp_ntz, open double"),
        trades=spark.createDataFrame(
            trades, "symbol string, session date, entry_idx int, exit_idx int, shares long, entry_price double, exit_price double, exit_reason string, pnl double"),
        lengths=spark.createDataFrame([(FRIDAY, LENGTH), (MONDAY, LENGTH)], "session date, max_len long"),
        # Bars of an unlisted symbol begin on a Saturday.
        sessions=spark.createDataFrame([(dt.date(2023, 12, 30),), (FRIDAY,), (MONDAY,)], "session date"),
    )


def legs():
    """All purchases and sales in order, with the balance after each."""
    made = []
    for s, d, i, j, n, a, b, _ in TRADES:
        made += [(d, i, 1, RANKS[s], s, "buy", -n * a * 1.0007), (d, j, 0, RANKS[s], s, "sell", n * b * 0.9993)]
    balance, out = CAPITAL, []
    for d, i, _, _, s, leg, amount in sorted(made):
        balance += amount
        out.append((s, d, leg, i, amount, balance))
    return out


def value(trade, i):
    s, d, _, _, n, price, *_ = trade
    return n * (opening(s, d, i) or price)


def marks():
    """Session, step, cash, open positions and equity after each step."""
    out = []
    for d in (FRIDAY, MONDAY):
        for step in range(3, LENGTH - 6):
            cash = CAPITAL + sum(amount for _, day, _, i, amount, _ in legs() if (day, i) <= (d, step + 1))
            held = [value(t, step + 1) for t in TRADES if t[1] == d and t[2] <= step + 1 < t[3]]
            out.append((d, step, cash, len(held), cash + sum(held)))
    return out


def same(made, want):
    assert len(made) == len(want)
    for a, b in zip(sorted(made), sorted(want)):
        assert all(x == pytest.approx(y, abs=1e-6) if isinstance(y, float) else x == y for x, y in zip(a, b)), (a, b)


def test_cash_ledger(run):
    made = op.cash_ledger(run.trades, run.ranks, CAPITAL).collect()
    same([tuple(r)[:6] for r in made], legs())
    assert {(r.symbol, r.session, r.leg) for r in made if r.low_cash} == {(s, d, leg) for s, d, leg, _, _, b in legs() if b < 100}


def test_marks_and_exposure(run):
    made = op.mark_to_market(run.trades, run.bars, run.lengths, run.ranks, CAPITAL)
    assert all(r.ts == minute(r.session, r.step + 1) for r in made.collect())
    same([tuple(r) for r in made.drop("ts").collect()], marks())
    want = []
    for d in (FRIDAY, MONDAY):
        for step in range(3, LENGTH - 6):
            held = [value(t, step + 1) for t in TRADES if t[1] == d and t[2] < step + 1 <= t[3]]
            want.append((d, step, float(sum(held)), len(held)))
    same([tuple(r) for r in op.gross_exposure(run.trades, run.bars, run.lengths).collect()], want)


def test_minute_curve_over_the_weekdays_of_all_sessions(run):
    first = dt.datetime(2024, 1, 1)  # the Monday after the first session, a Saturday
    points = {first: CAPITAL}
    points |= {minute(d, step + 1): equity for d, step, _, _, equity in marks()}
    for k in range(8):
        day = (first + dt.timedelta(days=k)).date()
        if day.weekday() < 5:
            points[dt.datetime.combine(day, dt.time(16))] = CAPITAL + sum(amount for _, d, _, _, amount, _ in legs() if d <= day)
    want, now, t = [], None, first
    while t <= dt.datetime.combine(MONDAY, dt.time(16)):
        now = points.get(t, now)
        want.append((t, now))
        t += dt.timedelta(minutes=1)
    same([tuple(r) for r in equity_curve_of(run, CAPITAL).collect()], want)


def test_counters(spark, run):
    # Made-up reasons: each symbol fails the z gate, then the others in turn, also after its entry.
    kinds = ["z_fail", "vol_fail", "trend_fail", "confirm_fail", "price_fail"]
    entry = {(s, d): i - 1 for s, d, i, *_ in TRADES}
    signals = [(s, d, b, "signal" if entry.get((s, d)) == b else kinds[(b + RANKS[s]) % 5])
               for s in RANKS for d in (FRIDAY, MONDAY) for b in range(3, LENGTH - 6) if (s, b) != ("CCC", 10)]
    want = dict.fromkeys(kinds, 0) | {"entries": 4, "intraday_exits": 2, "eod_closes": 2, "size_fail": 0, "cash_fail": 0, "missing_data": 2}
    for s, d, b, reason in signals:
        if reason == "price_fail" or (reason != "signal" and b < entry.get((s, d), LENGTH)):
            want[reason] += 1
    table = spark.createDataFrame(signals, "symbol string, session date, bar_idx int, reason string")
    assert dict(map(tuple, op.signal_funnel(table, run.trades, run.bars, run.lengths).collect())) == want
