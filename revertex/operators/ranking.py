"""Ranks over a whole table without bringing it into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revertex.session import cut_lineage


def rows_below(counts: DataFrame, value: str, n: str) -> DataFrame:
    """``counts`` with ``below``, the rows of smaller values, and ``total``, all rows.

    ``counts`` holds each ``value`` once, with the number of its rows in ``n``.  The values
    are dealt into ranges; each range adds up its own rows, and takes those of the ranges
    before it from a table of one row per range.
    """
    ranged = cut_lineage(counts.repartitionByRange(value).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(F.sum(n).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("total")
    )
    smaller = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_before") + F.coalesce(F.sum(n).over(smaller), F.lit(0))
    return ranged.join(F.broadcast(ranges), "_range").withColumn("below", below).drop("_range", "_before")
