"""Live risk monitor over streamed equity points.

Points may arrive late and out of order, and a late point can move the running
peak of every later point, so the monitor of a portfolio is recomputed from
all of its stored points whenever a micro-batch touches it.  That recompute
uses the batch curve operators, whose running peak is split per (portfolio,
day) with a carry-in, so no curve is ever one task's window.

Each micro-batch is stored under (portfolio bucket, batch id) with dynamic
partition overwrite, so a batch replayed after a stop replaces itself instead
of adding its points twice; the stream's checkpoint records the batches
consumed.  The recompute reads only the buckets of the touched portfolios.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from revertex.functions.columns import dbl
from revertex.operators.curves import drawdown_series, load_equity_curves
from revertex.sources.tables import EQUITY_CURVES

P = "portfolio_id"
# Portfolios are spread over this many storage buckets of points.
BUCKETS = 64
MONITOR_COLUMNS = [P, "last_ts", "last_equity", "peak", "current_drawdown", "max_drawdown", "breach"]


def monitor_of(points: DataFrame, breach_drawdown: float = -0.05) -> DataFrame:
    """Latest value, peak and drawdowns per portfolio of clean points."""
    last = points.groupBy(P).agg(
        F.max("ts").alias("last_ts"), F.max_by("equity", "ts").alias("last_equity"),
        F.max("equity").alias("peak"),
    )
    worst = drawdown_series(points).groupBy(P).agg(F.min("drawdown").alias("max_drawdown"))
    return last.join(worst, P).select(
        P, "last_ts", "last_equity", "peak",
        (F.try_divide(F.col("last_equity"), F.col("peak")) - 1).alias("current_drawdown"),
        "max_drawdown",
        (F.col("max_drawdown") < dbl(breach_drawdown)).alias("breach"),
    )


class EquityMonitor:
    """Stored points and the monitor table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, breach_drawdown: float = -0.05):
        self.spark = spark
        self.points_dir = f"{root.rstrip('/')}/points"
        self.monitor_dir = f"{root.rstrip('/')}/monitor"
        self.breach_drawdown = breach_drawdown

    @staticmethod
    def _bucket() -> Column:
        return F.pmod(F.xxhash64(P), F.lit(BUCKETS)).cast("int")

    def _points(self) -> DataFrame:
        schema = T.StructType(EQUITY_CURVES.fields + [T.StructField("bucket", T.IntegerType()),
                                                      T.StructField("batch_id", T.LongType())])
        try:
            return self.spark.read.schema(schema).parquet(self.points_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(*EQUITY_CURVES.fieldNames(), self._bucket().alias("bucket"),
                         F.lit(batch_id).cast("bigint").alias("batch_id"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch_id").parquet(self.points_dir)
        )
        touched = batch.select(P).distinct()
        buckets = [r[0] for r in touched.select(self._bucket()).distinct().collect()]
        stored = self._points().where(F.col("bucket").isin(buckets))
        points = load_equity_curves(stored.join(touched, P, "left_semi").drop("bucket", "batch_id"))
        (
            monitor_of(points, self.breach_drawdown)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(P).parquet(self.monitor_dir)
        )

    def read(self) -> DataFrame:
        schema = T.StructType([
            T.StructField("last_ts", T.TimestampNTZType()), T.StructField("last_equity", T.DoubleType()),
            T.StructField("peak", T.DoubleType()), T.StructField("current_drawdown", T.DoubleType()),
            T.StructField("max_drawdown", T.DoubleType()), T.StructField("breach", T.BooleanType()),
            T.StructField(P, T.StringType()),
        ])
        try:
            return self.spark.read.schema(schema).parquet(self.monitor_dir).select(*MONITOR_COLUMNS)
        except AnalysisException:
            return self.spark.createDataFrame([], schema).select(*MONITOR_COLUMNS)


def start_equity_monitor(spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str,
                         breach_drawdown: float = -0.05, files_per_trigger: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Start the monitor over equity point files landing in ``source_dir``."""
    monitor = EquityMonitor(spark, root, breach_drawdown)
    stream = (
        spark.readStream.schema(EQUITY_CURVES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    writer = stream.writeStream.foreachBatch(monitor.apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
