"""The latest point of one time series at the time of each row of another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_at(rows: DataFrame, time: str, points: DataFrame, point_time: str, keys: list[str]) -> DataFrame:
    """``rows`` with ``latest``: the point of the same ``keys`` with the latest time up to and including the row's.

    ``latest`` is a struct of the point's time and its other columns; it is null where no
    point is early enough, or a key is null.  Of points at one time, the largest counts.

    Both series are merged and run through in time order per key and day.  What a day
    inherits from earlier days comes from a table of one row per key and day, so no
    task goes through the whole series of a key, and no row is paired with several points.
    """
    values = [c for c in points.columns if c not in [*keys, point_time]]
    row, point = F.struct(*rows.columns), F.struct(F.col(point_time).alias("ts"), *values)
    known = points.dropna(subset=[*keys, point_time])
    merged = rows.select(*keys, F.col(time).alias("_t"), row.alias("_row")).unionByName(
        known.select(*keys, F.col(point_time).alias("_t"), point.alias("_point")), allowMissingColumns=True
    ).withColumn("_day", F.to_date("_t"))
    # Points come before rows of the same time.
    in_day = Window.partitionBy(*keys, "_day").orderBy("_t", F.col("_row").isNotNull(), "_point")
    days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = merged.groupBy(*keys, "_day").agg(F.max("_point").alias("_last")).select(
        *keys, "_day", F.last("_last", ignorenulls=True).over(days).alias("_earlier")
    )
    so_far = F.last("_point", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    return (
        merged.withColumn("_so_far", so_far).where(F.col("_row").isNotNull())
        .join(earlier, [*keys, "_day"], "left")
        .select("_row.*", F.coalesce("_so_far", "_earlier").alias("latest"))
    )
