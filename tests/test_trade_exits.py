"""Live exits over made-up sessions: equal to the batch strategy, each due in the batch that settles it."""

import datetime as dt
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from revertex.operators.daily import daily_trend
from revertex.operators.signals import signal_frame
from revertex.operators.trades import strategy_trades
from revertex.params import DEFAULT
from revertex.session import checkpoint_root
from revertex.streaming.trade_exits import EXIT_COLUMNS, PositionFeed, start_position_feed, start_trade_exits

SYMBOLS = ["AAA", "BBB", "CCC", "DDD"]


def invented_bars(spark):
    """Three weeks of 40 bars a day, less for one symbol, with jumps that reach the stop and the target."""
    pick, rows = np.random.default_rng(8), []
    for d in [k for k in range(19) if k % 7 < 5]:
        day = dt.date(2024, 1, 8) + dt.timedelta(days=d)
        for s, symbol in enumerate(SYMBOLS):
            steps = pick.normal(0, 0.4, 40) + np.where(pick.random(40) < 0.1, pick.choice([-4.0, 12.0], 40, p=[0.7, 0.3]), 0)
            close = 100 + 3 * d + np.cumsum(steps)
            for i in range(30 if s == 3 else 40):
                ts = dt.datetime.combine(day, dt.time(9, 30)) + dt.timedelta(minutes=i)
                o = float(round(close[i - 1] if i else close[0], 2))
                c = None if i == 39 and s == 1 else float(round(close[i], 2))
                rows.append((symbol, day, i, ts, o, o + 1, o - 1, c, 1000.0 + i, (570 + i) * 60_000))
    return spark.createDataFrame(
        rows, "symbol string, session date, bar_idx int, ts timestamp_ntz, open double, high double, low double, close double, volume double, ms_of_day long"
    )


@pytest.fixture(scope="module")
def case(spark):
    bars = invented_bars(spark).cache()
    ranks = spark.createDataFrame([(s, k) for k, s in enumerate(SYMBOLS)], "symbol string, symbol_rank int")
    frame = signal_frame(bars.join(ranks, "symbol"), daily_trend(bars, ranks.select("symbol")), causal=True)
    return bars, ranks, strategy_trades(frame, DEFAULT).select(*EXIT_COLUMNS)


def test_exits_equal_batch_trades_after_a_restart(spark, case):
    bars, ranks, trades = case
    want = sorted(map(tuple, trades.collect()))
    assert {t[-1] for t in want} == {"stop", "target", "close"}
    root = f"{checkpoint_root(spark)}/tests/exits-{uuid.uuid4().hex}"
    cuts = [dt.datetime(2024, 1, 17, 9, 59), dt.datetime(2024, 1, 23, 10, 4), dt.datetime(2024, 1, 27)]
    seen, start = [], dt.datetime(2024, 1, 1)
    for cut in cuts:  # each pass stops both streams and resumes them
        part = bars.where((F.col("ts") >= F.lit(start).cast("timestamp_ntz")) & (F.col("ts") < F.lit(cut).cast("timestamp_ntz")))
        part.coalesce(1).write.mode("append").parquet(f"{root}/in")
        start_position_feed(spark, f"{root}/in", ranks, f"{root}/state", f"{root}/ckpt1").awaitTermination()
        if cut == cuts[-1]:
            PositionFeed(spark, f"{root}/state", ranks).end_session("2024-01-26")
        start_trade_exits(spark, f"{root}/state", f"{root}/exits", f"{root}/ckpt2").awaitTermination()
        now = sorted(map(tuple, spark.read.parquet(f"{root}/exits").select(*EXIT_COLUMNS).collect()))
        assert set(seen) <= set(now)  # nothing emitted is changed or withdrawn
        # Due by now: exits of sessions that are over, and barrier exits with six bars of some symbol from theirs on.
        length = int((cut - dt.datetime.combine(cut.date(), dt.time(9, 30))).total_seconds() // 60)
        due = [t for t in want if t[1] < cut.date() or (t[1] == cut.date() and t[-1] != "close" and t[4] + 6 <= length)]
        assert now == due
        seen, start = now, cut
    assert seen == want
