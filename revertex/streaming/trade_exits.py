"""Live exits: when and why each open position closes, as bars stream in.

Two streams work in a row.

* ``start_position_feed`` is the entry alert stream.  After each micro-batch it also
  appends to a feed how every position of the sessions touched stands: its first bar
  beyond the stop or the target, its last close, and the session's length so far.
* ``start_trade_exits`` reads the feed.  Each symbol and session with a position is a key
  with its own state: how the position stood last.  A stop or target exit is emitted as
  soon as it is sure to lie in the range where exits are checked, which is when some
  symbol has enough later bars.  What is still open when the session is over closes by an
  event-time timer, which also clears the key's state.

So bars are compared in Spark's joins, and the state grows with open positions only.  An
emitted exit never changes: the first barrier hit of a prefix of the session is the first
of the whole session, and its range only grows.  After a stop, the checkpoint restores
positions and timers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from revertex.functions.columns import at_time_of_day, dbl, epoch_ntz, is_valid_price
from revertex.operators.signals import session_lengths
from revertex.params import DEFAULT, StrategyParams
from revertex.session import setting
from revertex.streaming.entry_alerts import _ALERTS, _BARS, EntryAlerts

EXIT_COLUMNS = ["symbol", "session", "entry_time", "entry_price", "exit_idx", "exit_time", "exit_price", "shares", "pnl", "exit_reason"]
FEED = (
    "symbol string, session date, ts timestamp_ntz, entry_idx int, entry_price double, entry_time timestamp_ntz, max_len long, "
    "hit_idx int, hit_time timestamp_ntz, hit_price double, last_close double"
)
#: Bars of one minute may come in any order.
DISORDER = "1 minute"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class PositionFeed(EntryAlerts):
    """Entry alerts under ``root``, and beside them the feed of positions."""

    def __init__(self, spark: SparkSession, root: str, ranks: DataFrame, params: StrategyParams = DEFAULT):
        super().__init__(spark, root, ranks, params)
        self.feed_dir = f"{root.rstrip('/')}/feed"

    def _append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch to the feed at once; a repeated batch replaces itself."""
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.feed_dir)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        sessions = [r["session"] for r in batch.select("session").distinct().collect()]
        if not sessions:
            return
        listed = self._read(self.bars_dir, _BARS).where(F.col("session").isin(sessions)).join(self.ranks, "symbol", "left_semi")
        reached = session_lengths(listed).join(listed.groupBy("session").agg(F.max("ts").alias("ts")), "session")
        positions = self._read(self.alerts_dir, _ALERTS).where(F.col("session").isin(sessions)).select(
            "symbol", "session", (F.col("signal_idx") + 1).alias("entry_idx"), "entry_price", "entry_time"
        )
        move = F.col("open") / F.col("entry_price") - 1
        beyond = (move <= dbl(-self.params.stop_pct)) | (move >= dbl(self.params.target_pct))
        hit = F.when((F.col("bar_idx") > F.col("entry_idx")) & is_valid_price("open") & beyond, F.col("bar_idx"))
        stand = listed.select("symbol", "session", "bar_idx", F.col("ts").alias("bar_ts"), "open", "close").join(
            positions, ["symbol", "session"]
        ).groupBy(*positions.columns).agg(
            F.min(hit).alias("hit_idx"), F.min_by("bar_ts", hit).alias("hit_time"), F.min_by("open", hit).alias("hit_price"),
            F.max_by("close", F.when(F.col("close").isNotNull(), F.col("bar_idx"))).alias("last_close"),
        )
        # A row without a position tells the exits the time, also when a batch has none.
        clock = batch.agg(F.lit("").alias("symbol"), F.max("session").alias("session"), F.max("ts").alias("ts"))
        self._append(stand.join(reached, "session").unionByName(clock, allowMissingColumns=True), batch_id)

    def end_session(self, session: str) -> None:
        """Tell the exit stream that ``session`` is over, though no later bar has come."""
        day = F.to_date(F.lit(session))
        clock = self.spark.range(1).select(
            F.lit("").alias("symbol"), day.alias("session"), at_time_of_day(day, 16, 3).alias("ts"),
            *[F.lit(None).cast(kind).alias(name) for name, kind in (f.split() for f in FEED.split(", ")[3:])],
        )
        self._append(clock, -int(session.replace("-", "")))


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


#: How a position stands, with its session's close; times are in microseconds.
STANDING = (
    "entry_idx int, entry_price double, entry_ts long, max_len int, hit_idx int, hit_ts long, hit_price double, "
    "last_close double, closes long"
)


class ExitSearch(StatefulProcessor):
    """The exit of one symbol's position in one session."""

    def __init__(self, params: StrategyParams):
        self.stop, self.target = params.stop_pct, params.target_pct
        self.skip_last = params.skip_last

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.position = handle.getValueState("position", f"{STANDING}, exited boolean")

    def _exit(self, key: tuple, position: tuple, over: bool) -> pd.DataFrame | None:
        """The exit that is due, if any: the first barrier hit in range, or the last close once the session is over."""
        entry_idx, price, entry_ts, max_len, hit_idx, hit_ts, hit_price, last_close, closes, _ = position
        if hit_idx is not None and hit_idx + self.skip_last + 1 <= max_len:
            made = (hit_idx, hit_ts, hit_price, "stop" if hit_price / price - 1 <= -self.stop else "target")
        elif over:
            made = (max_len - self.skip_last, closes, last_close, "close")
        else:
            return None
        return pd.DataFrame([(*key, entry_ts, price, *made)], columns=OUTPUT)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        names = [field.split() for field in STANDING.split(", ")]
        standings = [r for part in rows for r in part[["batch_id", *(n for n, _ in names)]].itertuples(index=False, name=None)]
        if not key[0]:
            return
        latest = max(standings, key=lambda r: r[0])[1:]
        latest = tuple(None if pd.isna(x) else float(x) if kind == "double" else int(x) for x, (_, kind) in zip(latest, names))
        exited = self.position.exists() and self.position.get()[-1]
        found = None if exited else self._exit(key, (*latest, False), over=False)
        self.position.update((*latest, exited or found is not None))
        self.handle.registerTimer(latest[-1] // 1000 + 1)
        if found is not None:
            yield found

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.position.exists() and not self.position.get()[-1]:
            yield self._exit(key, self.position.get(), over=True)
        self.position.clear()


OUTPUT = ["symbol", "session", "entry_ts", "entry_price", "exit_idx", "exit_ts", "exit_price", "exit_reason"]


def start_position_feed(spark: SparkSession, bars_dir: str, ranks: DataFrame, root: str, checkpoint_dir: str,
                        params: StrategyParams = DEFAULT, files_per_trigger: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the alert stream over clean bars landing in ``bars_dir`` in time order, with the feed for the exits."""
    feed = PositionFeed(spark, root, ranks, params)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _BARS if f.name != "batch_id")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(bars_dir)
    writer = stream.writeStream.foreachBatch(feed.apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_trade_exits(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str,
                      params: StrategyParams = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Start the exit stream over the feed of ``root``; exits are appended to ``out_dir`` as Parquet."""
    feed = spark.readStream.schema(f"{FEED}, batch_id long").parquet(f"{root.rstrip('/')}/feed")
    rows = feed.select(
        "symbol", "session", F.col("ts").cast("timestamp").alias("at"), "batch_id",
        "entry_idx", "entry_price", _micros(F.col("entry_time")).alias("entry_ts"), "max_len",
        "hit_idx", _micros(F.col("hit_time")).alias("hit_ts"), "hit_price", "last_close",
        # As instants, so that the timer and the watermark share the session's time zone.
        F.unix_micros(at_time_of_day("session", 16).cast("timestamp")).alias("closes"),
    ).withWatermark("at", DISORDER)
    kinds = "symbol string, session date, entry_ts long, entry_price double, exit_idx int, exit_ts long, exit_price double, exit_reason string"
    made = rows.groupBy("symbol", "session").transformWithStateInPandas(ExitSearch(params), kinds, "Append", "EventTime")
    closed = F.col("exit_reason") == "close"
    time = {c: F.timestamp_add("MICROSECOND", F.col(f"{c[:-5]}_ts"), epoch_ntz()) for c in ("entry_time", "exit_time")}
    exits = made.withColumns(time).withColumns({
        "exit_time": F.when(closed, at_time_of_day("session", 16)).otherwise(F.col("exit_time")),
        "shares": F.floor(dbl(params.fixed_notional) / F.col("entry_price")).cast("bigint"),
    }).withColumn("pnl", (F.col("exit_price") - F.col("entry_price")) * F.col("shares"))
    writer = exits.select(*EXIT_COLUMNS).writeStream.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # The store that keeps timers, and a part of it for each core: every micro-batch opens and saves all parts.
    with setting(spark, STATE_STORE, ROCKSDB), setting(spark, "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism)):
        return writer.format("parquet").option("path", out_dir).start()
