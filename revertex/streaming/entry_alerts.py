"""Live entry alerts: the first causal signal of each ticker and session as bars stream in.

Bars arrive in time order.  Every micro-batch is stored under (session, batch
id); the causal signal frame is then recomputed over the stored bars of the
sessions the batch touched, together with the weekdays before them that the
trend and volume gates read.  The first signal of a (symbol, session) becomes
an alert once its fill bar is stored and its bar is known to lie in the
tradable range; alerts already emitted are never emitted again or changed.

Why this is exact: every causal gate of a bar reads only that bar, earlier
bars and earlier sessions, plus the next bar's open (the fill).  The tradable
range ends ``skip_last + 2`` bars before the session's largest bar count,
which only grows as bars arrive, so a bar once inside the range stays inside,
and the first signal found on a prefix of the session is the first signal of
the whole session.  An alert can therefore be emitted as soon as it is
confirmed, and the set of alerts at the end equals the entries of the causal
strategy's trades.

State lives in files under ``root`` and in the stream's checkpoint: a
micro-batch replayed after a stop rewrites its own partition of stored bars
and finds its alerts already emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from revertex.operators import signals as os_
from revertex.operators.daily import daily_trend
from revertex.params import DEFAULT, StrategyParams
from revertex.sources.bars import BAR_COLUMNS

ALERT_COLUMNS = ["symbol", "session", "signal_idx", "signal_ts", "z", "entry_price", "entry_time"]

_BARS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("bar_idx", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume")],
    T.StructField("ms_of_day", T.LongType()),
    T.StructField("session", T.DateType()), T.StructField("batch_id", T.LongType()),
])
_ALERTS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("session", T.DateType()),
    T.StructField("signal_idx", T.IntegerType()), T.StructField("signal_ts", T.TimestampNTZType()),
    T.StructField("z", T.DoubleType()), T.StructField("entry_price", T.DoubleType()),
    T.StructField("entry_time", T.TimestampNTZType()), T.StructField("batch_id", T.LongType()),
])


def lookback_days(params: StrategyParams) -> int:
    """Calendar days before a session whose bars the causal gates may read.

    They hold the weekdays of the moving average that ends on the previous
    weekday, and a week more.
    """
    return 7 * (-(-params.trend_window // 5) + 1)


def first_signals(bars: DataFrame, ranks: DataFrame, params: StrategyParams = DEFAULT) -> DataFrame:
    """First causal signal per (symbol, session) of ``bars``, with its fill."""
    ub = bars.join(ranks, "symbol")
    frame = os_.signal_frame(ub, daily_trend(ub, ranks.select("symbol"), params), params, causal=True)
    sig = frame.where(F.col("reason") == "signal")
    return sig.groupBy("symbol", "session").agg(
        F.min("bar_idx").alias("signal_idx"),
        F.min_by("ts", "bar_idx").alias("signal_ts"),
        F.min_by("z", "bar_idx").alias("z"),
        F.min_by("exec_price", "bar_idx").alias("entry_price"),
        F.min_by("exec_ts", "bar_idx").alias("entry_time"),
    ).select(*ALERT_COLUMNS)


class EntryAlerts:
    """Stored bars and emitted alerts under ``root``."""

    def __init__(self, spark: SparkSession, root: str, ranks: DataFrame, params: StrategyParams = DEFAULT):
        self.spark = spark
        self.bars_dir = f"{root.rstrip('/')}/bars"
        self.alerts_dir = f"{root.rstrip('/')}/alerts"
        self.ranks = ranks
        self.params = params

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(*BAR_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
            .hint("rebalance", F.col("session"))  # few files per session, however many tasks read the batch
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("session", "batch_id").parquet(self.bars_dir)
        )
        sessions = [r["session"] for r in batch.select("session").distinct().collect()]
        if not sessions:
            return
        first, last = min(sessions), max(sessions)
        stored = self._read(self.bars_dir, _BARS).where(
            F.col("session").between(F.date_sub(F.lit(first), lookback_days(self.params)), F.lit(last))
        ).drop("batch_id")
        found = first_signals(stored, self.ranks, self.params).where(F.col("session").isin(sessions))
        emitted = self._read(self.alerts_dir, _ALERTS).where(F.col("session").isin(sessions))
        new = found.join(emitted.select("symbol", "session"), ["symbol", "session"], "left_anti")
        new.select(*ALERT_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(self.alerts_dir)

    def read(self) -> DataFrame:
        """Every alert emitted, once per (symbol, session), in the order of emission."""
        first = Window.partitionBy("symbol", "session").orderBy("batch_id")
        return (
            self._read(self.alerts_dir, _ALERTS)
            .withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
            .select(*ALERT_COLUMNS)
        )


def start_entry_alerts(spark: SparkSession, bars_dir: str, ranks: DataFrame, root: str,
                       checkpoint_dir: str, params: StrategyParams = DEFAULT, files_per_trigger: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Start the alert stream over clean bar files landing in ``bars_dir`` in time order."""
    alerts = EntryAlerts(spark, root, ranks, params)
    schema = T.StructType([f for f in _BARS.fields if f.name != "batch_id"])
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(bars_dir)
        .select(*BAR_COLUMNS)
    )
    writer = stream.writeStream.foreachBatch(alerts.apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
