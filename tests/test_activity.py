"""Merged daily summaries against exact figures, and days added later."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from revertex.operators.activity import ActivitySummaries
from revertex.operators.trade_analytics import unique_trades
from revertex.plans.bar_jobs import activity_by_period, clean_bars
from revertex.session import new_dir
from revertex.sources.tables import Tables


def exact(bars, trades, periods):
    volumes, runs = defaultdict(list), defaultdict(set)
    for first, last in periods:
        for r in bars:
            if first <= r.session <= last and r.volume is not None:
                volumes[first, last, r.symbol].append(r.volume)
        for t in trades:
            if first <= t.entry_time.date() <= last:
                runs[first, last, t.symbol].add(t.portfolio_id)
    return volumes, runs


def test_periods_are_within_the_stated_error(spark, sf001):
    bars = clean_bars(spark, sf001).select("symbol", "session", "volume").collect()
    trades = unique_trades(Tables(spark, sf001).trade_log).select("symbol", "portfolio_id", "entry_time").collect()
    days = sorted({r.session for r in bars})
    periods = {(d - dt.timedelta(days=d.weekday()), d + dt.timedelta(days=6 - d.weekday())) for d in days} | {(days[0], days[-1])}
    volumes, runs = exact(bars, trades, periods)
    made = {(r.first_day, r.last_day, r.symbol): r for r in activity_by_period(spark, sf001).collect()}
    assert made.keys() == volumes.keys() | runs.keys()
    for key, r in made.items():
        own = sorted(volumes[key])
        assert r.n_volumes == len(own)
        for p, v in ((0.5, r.median_volume), (0.95, r.p95_volume)):
            if own:
                ranks = [i + 1 for i, x in enumerate(own) if x == v]
                assert min(abs(i - p * len(own)) for i in ranks) <= max(1, 0.01 * len(own))
            else:
                assert v is None
        assert abs(r.n_portfolios - len(runs[key])) <= max(1, 0.05 * len(runs[key]))


def test_new_days_leave_the_others_as_they_are(spark, odd):
    bars, trades = clean_bars(spark, odd).cache(), unique_trades(Tables(spark, odd).trade_log)
    days = [r[0] for r in bars.select("session").distinct().orderBy("session").collect()]
    store = ActivitySummaries(spark, new_dir(spark, "tests"))
    store.add_days(bars.where(F.col("session") <= days[2]), trades.where(F.to_date("entry_time") <= days[2]))
    files = set(store.read().inputFiles())
    store.add_days(bars, trades)
    store.add_days(bars, trades)
    assert files < set(store.read().inputFiles())
    assert store.read().groupBy("symbol", "session").count().where("count > 1").isEmpty()
    assert store.read().agg(F.sum("n_bars")).first()[0] == bars.count()
