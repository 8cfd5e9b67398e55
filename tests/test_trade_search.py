"""The trade search on hand-built sessions against a plain loop over the bars."""

import datetime as dt

from revertex.operators.trades import trades_from_frame

DAY = dt.date(2024, 1, 3)
SCHEMA = ("symbol string, session date, bar_idx int, ts timestamp_ntz, open double, close double, "
          "z double, reason string, exec_price double, exec_ts timestamp_ntz, max_len int")


def frame_rows(symbol, opens, closes, signals, max_len):
    start = dt.datetime(2024, 1, 3, 9, 30)
    rows = []
    for i, (o, c) in enumerate(zip(opens, closes)):
        nxt = opens[i + 1] if i + 1 < len(opens) else None
        rows.append((symbol, DAY, i, start + dt.timedelta(minutes=i), o, c, -1.0 if i in signals else 0.5,
                     "signal" if i in signals else "z_fail", nxt,
                     start + dt.timedelta(minutes=i + 1) if nxt is not None else None, max_len))
    return rows


def loop_trade(opens, closes, signals, max_len, stop=0.022, target=0.10):
    s = min(signals)
    entry_idx, entry = s + 1, opens[s + 1]
    for j in range(entry_idx + 1, max_len - 5):
        o = opens[j] if j < len(opens) else None
        if o is not None and o > 0:
            move = o / entry - 1
            if move <= -stop:
                return entry_idx, j, o, "stop"
            if move >= target:
                return entry_idx, j, o, "target"
    last = [c for c in closes if c is not None][-1]
    return entry_idx, max_len - 5, last, "close"


def test_stop_target_and_close_exits(spark):
    sessions = {
        # Made-up prices for the test: a fall through the stop, a jump past the target, and a
        # drift that ends at the close (last close missing, so the one before it counts).
        "DN": ([100.0] * 8 + [99.0, 97.0, 96.0] + [96.0] * 9, [100.0] * 20, {5, 7}),
        "UP": ([50.0] * 9 + [0.0, None, 56.0] + [56.0] * 8, [50.0] * 20, {4}),
        "FLAT": ([20.0] * 20, [20.0] * 18 + [20.5, None], {6}),
    }
    rows = []
    for sym, (opens, closes, sig) in sessions.items():
        rows += frame_rows(sym, opens, closes, sig, 20)
    got = {r["symbol"]: r for r in trades_from_frame(spark.createDataFrame(rows, SCHEMA)).collect()}
    for sym, (opens, closes, sig) in sessions.items():
        entry_idx, exit_idx, price, kind = loop_trade(opens, closes, sig, 20)
        r = got[sym]
        assert (r["entry_idx"], r["exit_idx"], r["exit_price"], r["exit_reason"]) == (
            entry_idx, exit_idx, price, kind), sym
        assert r["entry_price"] == opens[entry_idx]
        assert r["shares"] == int(50_000 // opens[entry_idx])
        assert abs(r["pnl"] - (price - opens[entry_idx]) * r["shares"]) < 1e-9
    assert got["FLAT"]["exit_time"] == dt.datetime(2024, 1, 3, 16, 0)
