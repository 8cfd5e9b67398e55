"""Sizing, exposure cap, cash admission and position cap against plain Python loops."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from revertex.operators import portfolio as op

D1, D2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def make_orders(seed=7, n=60):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        session = D1 if i % 2 else D2
        price = rnd.choice([0.5, 12.0, 99.99, 250.0, 1000.0, 5.0])
        # Repeated entry_idx within a session exercises the rank tie-break.
        rows.append((f"S{i:02d}", session, rnd.randint(4, 12), price, rnd.randint(1, 3000),
                     rnd.choice([0.0, 0.01, 0.5, None]), rnd.choice([0.0, 0.002, None])))
    return rows


def test_position_sizing_example_and_floors(spark):
    trades = spark.createDataFrame(
        [("A", D1, 5, 100.0), ("B", D1, 6, 3.0), ("C", D1, 7, 2_000_000.0)],
        "symbol string, session date, entry_idx int, entry_price double")
    ind = spark.createDataFrame(
        [("A", D1, 4, 0.5, 0.005), ("B", D1, 5, None, None), ("C", D1, 6, 1.0, 0.01)],
        "symbol string, session date, bar_idx int, atr double, volatility double")
    got = {r["symbol"]: r for r in op.position_sizing(trades, ind, 1_000_000.0).collect()}
    assert got["A"]["shares"] == 500 and not got["A"]["size_fail"]
    assert got["B"]["risk"] == 1e-4 and got["B"]["shares"] == math.floor(50_000 / 3.0)
    assert got["C"]["shares"] == 0 and got["C"]["size_fail"]


def test_exposure_cap_and_cash_admission_match_loops(spark):
    rows = make_orders()
    sized = spark.createDataFrame(
        [(s, d, e, p, sh, False) for s, d, e, p, sh, _, _ in rows],
        "symbol string, session date, entry_idx int, entry_price double, shares bigint, size_fail boolean")
    ranks = spark.createDataFrame([(s, i) for i, (s, *_) in enumerate(rows)], "symbol string, symbol_rank int")
    equity = 400_000.0
    capped = op.exposure_cap(sized, ranks, equity)
    got_cap = {r["symbol"]: r for r in capped.collect()}
    admitted = {r["symbol"]: r for r in op.cash_admission(capped, equity).collect()}

    rank = {s: i for i, (s, *_) in enumerate(rows)}
    for session in (D1, D2):
        orders = sorted((r for r in rows if r[1] == session), key=lambda r: (r[2], rank[r[0]]))
        used, spent, blocked = 0.0, 0.0, False
        for s, _, _, price, shares, _, _ in orders:
            room = max(0.0, 2.2 * equity - used)
            final = min(shares, math.floor(room / price))
            used += shares * price
            assert got_cap[s]["final_shares"] == final
            assert math.isclose(got_cap[s]["room"], room, rel_tol=1e-12, abs_tol=1e-6)
            if final == 0:
                assert s not in admitted
                continue
            cost = final * price * 1.0007
            avail = equity - spent
            spent += cost
            status = "cash_fail" if cost > avail else "size_fail" if cost > 0.75 * avail else "admitted"
            want = "blocked" if blocked else status
            blocked = blocked or status != "admitted"
            assert admitted[s]["status"] == want
            assert math.isclose(admitted[s]["avail"], avail, rel_tol=1e-9, abs_tol=1e-6)


def test_cash_admission_example(spark):
    # Cost 50,035 against cash 50,000, 60,000 and 70,000: cash_fail, size_fail, admitted.
    capped = spark.createDataFrame(
        [("A", D1, 5, 0, 500, 100.0, False)],
        "symbol string, session date, entry_idx int, symbol_rank int, final_shares bigint, "
        "entry_price double, size_fail boolean")
    for cash, want in ((50_000.0, "cash_fail"), (60_000.0, "size_fail"), (70_000.0, "admitted")):
        assert op.cash_admission(capped, cash).first()["status"] == want


def test_max_positions_keeps_first_n_by_time_then_rank(spark):
    rows = make_orders(seed=3, n=40)
    trades = spark.createDataFrame(
        [(s, d, e, p, p * 1.01, 1.0) for s, d, e, p, *_ in rows],
        "symbol string, session date, entry_idx int, entry_price double, exit_price double, pnl double")
    ranks = spark.createDataFrame([(s, 40 - i) for i, (s, *_) in enumerate(rows)], "symbol string, symbol_rank int")
    got = {(r["session"], r["slot"]): r["symbol"] for r in op.max_positions(trades, ranks, 5).collect()}
    rank = {s: 40 - i for i, (s, *_) in enumerate(rows)}
    for session in (D1, D2):
        orders = sorted((r for r in rows if r[1] == session), key=lambda r: (r[2], rank[r[0]]))
        for slot, r in enumerate(orders[:5], start=1):
            assert got[(session, slot)] == r[0]
        assert (session, 6) not in got


def test_compound_equity_matches_the_recurrence(spark):
    rows = [("A", D1, 100.0, 101.0), ("B", D1, 50.0, 49.0), ("C", D2, 20.0, 21.5), ("D", D2, 7.0, 7.0)]
    trades = spark.createDataFrame(rows, "symbol string, session date, entry_price double, exit_price double")
    got = op.compound_equity(trades, 1_000_000.0).orderBy("session").collect()
    equity = 1_000_000.0
    for r, session in zip(got, (D1, D2)):
        day = [t for t in rows if t[1] == session]
        net = sum(math.floor(0.05 * equity / p) * (x * 0.9993 - p * 1.0007) for _, _, p, x in day)
        assert math.isclose(r["opening_equity"], equity) and r["n_trades"] == len(day)
        assert math.isclose(r["net_pnl"], net, rel_tol=1e-12)
        equity += net


def test_balances_of_many_sessions_settle_in_few_passes(spark):
    rnd = random.Random(3)
    days = [D1 + dt.timedelta(days=k) for k in range(120)]
    rows = [(d, rnd.choice([0.5, 12.0, 99.99, 250.0]), rnd.choice([0.7, 0.9, 1.05, 1.3])) for d in days for _ in range(4)]
    trades = spark.createDataFrame(rows, "session date, price double, growth double").cache()
    passes = []

    def settle(orders, equity):
        passes.append(equity)
        return orders.withColumn("net_pnl", F.floor(0.05 * equity / F.col("price")) * F.col("price") * (F.col("growth") - 1))

    got = op.carry_equity(trades, 30_000.0, settle).orderBy("session").collect()
    equity = 30_000.0
    for r, d in zip(got, days, strict=True):
        net = sum(math.floor(0.05 * equity / p) * p * (g - 1) for s, p, g in rows if s == d)
        assert math.isclose(r["opening_equity"], equity) and math.isclose(r["net_pnl"], net, rel_tol=1e-9, abs_tol=1e-6)
        equity += net
    assert len(passes) < 20


def test_compounded_trades_size_each_session_on_the_balance_left_before(spark):
    orders = [(s, D1 if i % 2 else D2, e, p) for i, (s, _, e, p, *_) in enumerate(make_orders(seed=5))]
    rows = [(s, d, e, p, p * (1.3 if i % 3 else 0.8)) for i, (s, d, e, p) in enumerate(orders)]
    trades = spark.createDataFrame(
        [(*r, 1, 0.0, 0.0) for r in rows],
        "symbol string, session date, entry_idx int, entry_price double, exit_price double, "
        "shares bigint, pnl double, pnl_pct double")
    frame = spark.createDataFrame(
        [(s, d, e - 1, 0.02 * p, 0.01, 42.0) for s, d, e, p, _ in rows],
        "symbol string, session date, bar_idx int, atr double, volatility double, trend_sma double")
    ranks = spark.createDataFrame([(r[0], i) for i, r in enumerate(rows)], "symbol string, symbol_rank int")
    got = {r["symbol"]: (r["shares"], r["net_pnl"], r["daily_sma"])
           for r in op.compounded_trades(trades, frame, ranks, 30_000.0).collect()}

    rank = {r[0]: i for i, r in enumerate(rows)}
    equity, want = 30_000.0, {}
    for session in (D1, D2):
        requested = spent = net = 0.0
        for s, _, _, p, x in sorted((r for r in rows if r[1] == session), key=lambda r: (r[2], rank[r[0]])):
            shares = min(math.floor(0.035 * equity / (0.02 * p)), math.floor(0.05 * equity / p))
            if shares == 0:
                continue
            final = min(shares, math.floor(max(0.0, 2.2 * equity - requested) / p))
            requested += shares * p
            if final == 0:
                continue
            cost = final * p * 1.0007
            if cost > 0.75 * (equity - spent):
                break
            spent += cost
            want[s] = final, final * (x * 0.9993 - p * 1.0007), 42.0
            net += want[s][1]
        equity += net
    assert got.keys() == want.keys() and 0 < len(want) < len(rows)
    for s, (shares, net_pnl, sma) in want.items():
        assert got[s][0] == shares and math.isclose(got[s][1], net_pnl) and got[s][2] == sma
