"""Daily activity summaries that add up to any period.

Each symbol and day keeps two sketches: the distribution of its minute volumes (KLL) and
the portfolios that traded it (HyperLogLog).  Sketches of many days merge into that of a
period with the error of a single one, so a period never reads bars or trades again, and
its cost depends on its days and symbols only.

A rank in the volumes is off by less than 0.5 % of them in 99 of 100 cases, and by 1 %
practically never; up to ``VOLUMES`` volumes it is exact.  The number of portfolios has a
standard error of 0.8 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from revertex.functions.columns import day_sequence

#: Size parameter of the volume sketch.
VOLUMES = 1024
#: Base-2 logarithm of the portfolio sketch's buckets.
PORTFOLIO_BITS = 14
SUMMARY = "symbol string, n_bars long, n_volumes long, volumes binary, portfolios binary, session date"


def daily_activity(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """One summary per symbol and day that has bars, or trades entered."""
    volume = F.col("volume").cast("double")
    traded = bars.groupBy("symbol", "session").agg(
        F.count(F.lit(1)).alias("n_bars"), F.count("volume").alias("n_volumes"), F.kll_sketch_agg_double(volume, F.lit(VOLUMES)).alias("volumes")
    )
    runs = trades.groupBy("symbol", F.to_date("entry_time").alias("session")).agg(
        F.hll_sketch_agg("portfolio_id", PORTFOLIO_BITS).alias("portfolios")
    )
    return traded.join(runs, ["symbol", "session"], "full").select(
        "symbol", F.coalesce("n_bars", F.lit(0)).alias("n_bars"), F.coalesce("n_volumes", F.lit(0)).alias("n_volumes"),
        F.when(F.col("n_volumes") > 0, F.col("volumes")).alias("volumes"), "portfolios", "session",
    )


def weeks_and_span(sessions: DataFrame) -> DataFrame:
    """``first_day`` and ``last_day`` of every Monday-to-Sunday week with a session, and of the whole span."""
    monday = F.date_trunc("week", "session").cast("date")
    weeks = sessions.select(monday.alias("first_day"), F.date_add(monday, 6).alias("last_day"))
    span = sessions.agg(F.min("session").alias("first_day"), F.max("session").alias("last_day")).where("first_day is not null")
    return weeks.union(span).distinct()


class ActivitySummaries:
    """The summaries stored under ``root``, partitioned by day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/daily_activity"

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(SUMMARY).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], SUMMARY)

    def add_days(self, bars: DataFrame, trades: DataFrame) -> None:
        """Summarise the days that are not stored yet, and leave the others as they are."""
        known = self.read().select("session").distinct()
        new_bars = bars.join(known, "session", "left_anti")
        new_trades = trades.withColumn("session", F.to_date("entry_time")).join(known, "session", "left_anti")
        # Each day is written by few tasks, so that it has few files.
        made = daily_activity(new_bars, new_trades).hint("rebalance", F.col("session"))
        made.write.mode("append").partitionBy("session").parquet(self.path)

    def by_period(self, periods: DataFrame | None = None) -> DataFrame:
        """Median and 95th percentile of minute volume, and distinct portfolios, per symbol and period.

        ``periods`` has ``first_day`` and ``last_day``, both inclusive; by default they are
        every week with bars and the whole span of bars.
        """
        summaries = self.read()
        if periods is None:
            periods = weeks_and_span(summaries.where("n_bars > 0").select("session").distinct())
        days = periods.distinct().select("first_day", "last_day", F.explode(day_sequence("first_day", "last_day")).alias("session"))
        merged = days.join(summaries, "session").groupBy("first_day", "last_day", "symbol").agg(
            F.sum("n_volumes").alias("n_volumes"), F.kll_merge_agg_double("volumes").alias("_volumes"),
            F.hll_union_agg("portfolios").alias("_portfolios"), F.count("portfolios").alias("_traded"),
        ).where("n_volumes > 0 or _traded > 0")

        def quantile(p: float):
            return F.when(F.col("n_volumes") > 0, F.kll_sketch_get_quantile_double("_volumes", F.lit(p)))

        return merged.select(
            "first_day", "last_day", "symbol", "n_volumes", quantile(0.5).alias("median_volume"), quantile(0.95).alias("p95_volume"),
            F.when(F.col("_traded") > 0, F.hll_sketch_estimate("_portfolios")).otherwise(F.lit(0)).alias("n_portfolios"),
        )
