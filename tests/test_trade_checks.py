"""Excursions and the audit of logged trades on made-up bars and trades."""

from datetime import datetime

from revertex.operators import trade_analytics as ta

BARS = """
    select 'ABC' symbol, date'2024-01-02' session, cast(i as int) bar_idx,
           timestampadd(minute, i, timestamp_ntz'2024-01-02 09:30:00') ts,
           cast(o as double) open, cast(h as double) high, cast(l as double) low, (570 + i) * 60000L ms_of_day
    from values (0, 10, 11, 9), (1, 10, 12, 0), (2, 10, 12, 8), (3, 10, 99, 1) t(i, o, h, l)"""
SCHEMA = """trade_id long, portfolio_id string, symbol string, entry_time timestamp_ntz, exit_time timestamp_ntz,
    entry_price double, exit_price double, shares long, pnl double"""


def at(minute, day=2):
    return datetime(2024, 1, day, 9, minute)


def test_excursions(spark):
    rows = [
        (1, "p", "ABC", at(30), at(33), 10.0, 11.0, 1, 1.0),  # the fourth bar begins as it closes
        (2, "p", "XYZ", at(30), at(33), 10.0, 11.0, 1, 1.0),
        (3, "p", "ABC", at(30), None, 10.0, None, 1, None),
        (4, "p", "ABC", at(30), at(31), 0.0, 1.0, 1, 1.0),
    ]
    got = {r.trade_id: r[3:] for r in ta.trade_excursions(spark.createDataFrame(rows, SCHEMA), spark.sql(BARS)).collect()}
    assert set(got) == {1, 2, 4}
    assert got[1][0] == 3 and got[2] == (0, None, None, None, None)
    assert abs(got[1][1] - 0.2) < 1e-12 and got[1][2] == at(31)
    assert abs(got[1][3] + 0.2) < 1e-12 and got[1][4] == at(32)
    assert got[4] == (1, None, at(30), None, at(30))


def test_excursions_keep_one_row_per_trade(spark, capsys):
    trades = spark.createDataFrame([(1, "p", "ABC", at(30), at(33), 10.0, 11.0, 1, 1.0)], SCHEMA)
    ta.trade_excursions(trades, spark.sql(BARS)).explain()
    plan = capsys.readouterr().out
    # A copy per time bucket or a sort of (trade, bar) pairs would grow with both tables.
    assert "Join" in plan and "Generate" not in plan and "SortAggregate" not in plan


def test_audit(spark):
    rows = [
        (1, "p", "ABC", at(30), at(33), 10.004, 11.0, 10, 9.96),
        (2, "p", "ABC", at(31, 3), at(33, 4), 10.0, 11.0, 10, 99.0),
        (3, "q", "ABC", at(31), at(30), 10.5, float("nan"), 10, 5.0),
        (4, "q", "ABC", at(32), None, 10.0, None, 10, None),
    ]
    curves = spark.createDataFrame([("p",), ("Q",)], "portfolio_id string")
    made = ta.audit_trade_log(spark.createDataFrame(rows, SCHEMA), spark.sql(BARS), curves)
    assert {(r.trade_id, r.failed_check) for r in made.collect()} == {
        (2, "no_bar"), (2, "exit_time"), (2, "pnl"),
        (3, "entry_price"), (3, "exit_time"), (3, "repeated"), (3, "no_curve"),
        (4, "repeated"), (4, "no_curve"),
    }
