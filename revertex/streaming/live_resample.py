"""Coarser bars from a live feed: each published once and final, with late bars set aside.

Bars come in the order of their arrival.  A bucket accepts bars until ``delay`` after its
end; a bar that arrives later than that is late, whatever the other bars do.  So it does
not matter how the stream is cut into micro-batches.

Spark keeps the open buckets as the state of a windowed aggregation.  Their event time is
the moment until which they accept bars.  No accepted bar can be due earlier than the bars
before it arrived, and the watermark trails the latest due time by what lies between the
two at most, so it never closes a bucket that may still get a bar.

A bucket is published once the feed has moved on by ``delay`` and a bucket's width.  When a
feed rests, a row with nothing but its arrival time (``quiet_feed``) moves it on.

Every micro-batch writes a state file and an output file per state partition, whatever it
holds, and Spark cannot join such partitions.  So a new stream gets one per core.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revertex.operators.bar_quality import bucket_start, bucket_values
from revertex.session import setting
from revertex.sources.bars import PRICE_COLUMNS

FEED = (
    "symbol string, session date, bar_idx int, ts timestamp_ntz, open double, high double, low double, close double, "
    "volume double, ms_of_day long, arrived timestamp_ntz"
)
WIDTH_MINUTES = 5
DELAY = dt.timedelta(days=1)
BUCKET_COLUMNS = ["symbol", "session", "bucket_ts", *PRICE_COLUMNS, "n_bars"]


def accepted_until(width_minutes: int, delay: dt.timedelta) -> Column:
    """When a bar's bucket stops accepting bars; for a row without a bar, the last time any bar before it could name."""
    ends = F.timestamp_add("MINUTE", F.lit(width_minutes), F.coalesce(bucket_start(width_minutes), F.col("arrived")))
    return F.timestamp_add("SECOND", F.lit(int(delay.total_seconds())), ends)


def quiet_feed(spark: SparkSession, source_dir: str, now: dt.datetime) -> None:
    """Tell the streams over ``source_dir`` that nothing more arrives before ``now``."""
    clock = spark.createDataFrame([(now,)], "arrived timestamp_ntz")
    blank = [F.lit(None).cast(kind).alias(name) for name, kind in (f.split() for f in FEED.split(", ")[:-1])]
    clock.select(*blank, "arrived").write.mode("append").parquet(source_dir)


def _start(rows: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).option("path", out_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.format("parquet").start()


def _feed(spark: SparkSession, source_dir: str, width_minutes: int, delay: dt.timedelta, files_per_trigger: int) -> DataFrame:
    rows = spark.readStream.schema(FEED).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    return rows.withColumn("until", accepted_until(width_minutes, delay))


def start_live_resample(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, width_minutes: int = WIDTH_MINUTES,
                        delay: dt.timedelta = DELAY, files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Publish the bars of ``width_minutes`` of the feed in ``source_dir`` to ``out_dir``, each once."""
    rows = _feed(spark, source_dir, width_minutes, delay, files_per_trigger)
    # A minute more, because a bar that is due exactly at the watermark would be dropped.
    behind = f"{int(delay.total_seconds()) + 60 * (width_minutes + 1)} seconds"
    open_buckets = rows.withColumn("due", F.col("until").cast("timestamp")).withWatermark("due", behind).where(
        F.col("arrived").cast("timestamp") <= F.col("due")
    )
    made = open_buckets.groupBy("symbol", "session", bucket_start(width_minutes).alias("bucket_ts"), "due").agg(
        *bucket_values(), F.count("bar_idx").alias("_bars")
    )
    with setting(spark, "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism)):
        return _start(made.where("_bars > 0").select(*BUCKET_COLUMNS), out_dir, checkpoint_dir, available_now)


def start_late_bars(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, width_minutes: int = WIDTH_MINUTES,
                    delay: dt.timedelta = DELAY, files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Set the late bars of the feed aside in ``out_dir``."""
    rows = _feed(spark, source_dir, width_minutes, delay, files_per_trigger)
    return _start(rows.where(F.col("arrived") > F.col("until")).drop("until"), out_dir, checkpoint_dir, available_now)


def late_bar_counts(late_bars: DataFrame) -> DataFrame:
    """The number of late bars per symbol and session."""
    return late_bars.groupBy("symbol", "session").agg(F.count(F.lit(1)).alias("n_late"))
