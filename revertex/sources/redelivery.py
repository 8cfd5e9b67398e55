"""What re-sent bar files would change against the file that is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revertex.sources.bar_files import keyed_files, select_bar_files
from revertex.sources.bars import PRICE_COLUMNS, parse_bar_times, session_hours

BAR = ["ts", *PRICE_COLUMNS]


def redelivery_changes(minute_bars: DataFrame, bar_files: DataFrame) -> DataFrame:
    """One row for each bar that a file holds more or fewer times than the file read for its ticker-day.

    ``delta`` is the difference in copies: applied to the bars of the file that is read,
    it gives exactly those of ``path``, repeats included.  ``change`` is ``changed`` where a
    time gains one bar and loses another, else ``added`` or ``removed``.  Files without
    bars are not compared; a chosen file without bars counts as empty.
    """
    day = ["symbol", "session"]
    files = keyed_files(bar_files).select(F.col("path").alias("file_path"), *day)
    held = parse_bar_times(minute_bars).join(files, "file_path").where(session_hours())
    held = held.groupBy("file_path", *day, *BAR).agg(F.count(F.lit(1)).alias("n"))
    chosen = select_bar_files(bar_files).select(F.col("path").alias("file_path"))
    others = held.join(chosen, "file_path", "left_anti").select(F.col("file_path").alias("path"), *day, *BAR, F.col("n").alias("delta"))
    read = held.join(chosen, "file_path", "left_semi").select(*day, *BAR, (-F.col("n")).alias("delta"))
    # The bars of the file read go once to every file compared with it.
    against = others.select("path", *day).distinct().join(read, day).select(others.columns)
    differ = others.unionAll(against).groupBy("path", *day, *BAR).agg(F.sum("delta").alias("delta")).where("delta <> 0")
    at = Window.partitionBy("path", "ts")
    both = (F.max("delta").over(at) > 0) & (F.min("delta").over(at) < 0)
    kind = F.when(both, "changed").when(F.col("delta") > 0, "added").otherwise("removed")
    return differ.withColumn("change", kind)
