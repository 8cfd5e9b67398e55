"""Curves that reach zero, and curves without a day in common with the index."""

import datetime

from revertex.operators import curves
from revertex.params import StrategyParams
from revertex.streaming.entry_alerts import lookback_days


def equity(spark, values):
    rows = [("p", datetime.datetime(2024, 1, 2 + k, 16), v) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "portfolio_id string, ts timestamp_ntz, equity double")


def test_zero_equity_gives_no_return_after_it(spark):
    made = curves.period_returns(equity(spark, [100.0, 0.0, 50.0])).where("kind = 'day'").orderBy("period_start").collect()
    assert [r.ret for r in made] == [0.0, -1.0, None]
    summary = curves.curve_summary(equity(spark, [0.0, 0.0])).collect()[0]
    assert (summary.total_return_pct, summary.max_drawdown_pct) == (None, None)


def test_portfolio_without_index_days_stays(spark):
    days = curves.daily_returns(equity(spark, [100.0, 110.0]))
    index = spark.createDataFrame([("LGX", datetime.date(2023, 1, 2), 0.1)], "index_code string, session date, ret double")
    assert [tuple(r) for r in curves.benchmark_comparison(days, index).collect()] == [("p", 0, None, None, None)]


def test_alert_history_holds_the_whole_average():
    for window in (1, 5, 6, 15, 200):
        end = datetime.date(2024, 6, 3)  # a Monday
        span = [end - datetime.timedelta(k) for k in range(1, lookback_days(StrategyParams(trend_window=window)) + 1)]
        assert sum(d.weekday() < 5 for d in span) >= window + 1


def test_curves_that_start_at_zero_stop_no_job(spark):
    from revertex.streaming.equity_monitor import monitor_of

    start = datetime.datetime(2024, 1, 2, 10)
    rows = [(p, start + datetime.timedelta(days=k), v) for p, own in {"zero": [0.0, 0.0], "late": [0.0, 10.0, 5.0], "sound": [100.0, 110.0, 99.0, 121.0]}.items() for k, v in enumerate(own)]
    table = spark.createDataFrame(rows, "portfolio_id string, ts timestamp_ntz, equity double")
    index = spark.createDataFrame([("LGX", datetime.date(2024, 1, 3), 0.1)], "index_code string, session date, ret double")
    made = {r.portfolio_id: r for r in curves.performance_summary(table).collect()}
    assert (made["zero"].total_return, made["zero"].max_drawdown) == (None, None)
    assert (made["late"].total_return, made["late"].max_drawdown) == (None, -0.5)
    assert abs(made["sound"].total_return - 0.21) < 1e-12 and abs(made["sound"].max_drawdown + 0.1) < 1e-12
    assert sorted((r.portfolio_id, round(r.depth, 9)) for r in curves.drawdown_episodes(table).collect()) == [("late", -0.5), ("sound", -0.1)]
    for job in (curves.tear_sheet, curves.risk_profile):
        assert {r.portfolio_id for r in job(table, index).collect()} == {"zero", "late", "sound"}
    assert {r.portfolio_id: r.current_drawdown for r in monitor_of(table).collect()} == {"zero": None, "late": -0.5, "sound": 0.0}
    assert curves.rank_portfolios(curves.performance_summary(table)).count() == 3
