"""Out-of-sample test of parameter choice: each week trades what earned most in the weeks before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revertex.functions.columns import dbl

PARAMETERS = ["z_entry", "stop_pct", "target_pct"]


def _week_start(day: str):
    return F.to_date(F.date_trunc("week", day))


def walk_forward(trades: DataFrame, sessions: DataFrame, grid: list[tuple[float, float, float]],
                 n: int = 4) -> DataFrame:
    """One row per week of ``sessions`` but the first: the parameters chosen and what they then earned.

    ``trades`` are those of every grid row.  The choice is the grid row with the highest
    total ``pnl``, in cents, of the ``n`` calendar weeks before; ties go to the smallest
    parameters.  Only the totals per grid row and week are compared, so later weeks never
    change a row and the tables after the first aggregation are bounded by the calendar.
    """
    earned = trades.groupBy(_week_start("session").alias("week_start"), *PARAMETERS).agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("pnl").alias("test_pnl"))
    rows = F.array(*[F.struct(*[dbl(v).alias(c) for c, v in zip(PARAMETERS, row)]) for row in grid])
    weeks = sessions.select(_week_start("session").alias("week_start")).distinct()
    cells = (
        weeks.select("week_start", F.explode(rows).alias("_p")).select("week_start", "_p.*")
        .join(earned, ["week_start", *PARAMETERS], "left")
        .fillna({"n_trades": 0, "test_pnl": 0.0})
        .withColumn("_day", F.unix_date("week_start"))
    )
    by_row = Window.partitionBy(*PARAMETERS).orderBy("_day")
    before = F.sum("test_pnl").over(by_row.rangeBetween(-7 * n, -7))
    scored = (
        cells.withColumn("train_pnl", F.round(F.coalesce(before, dbl(0.0)), 2))
        .withColumn("_week", F.row_number().over(by_row))
        .where(F.col("_week") > 1)
    )
    best = F.min_by(F.struct(*PARAMETERS, "train_pnl", "n_trades", "test_pnl"),
                    F.struct((dbl(0.0) - F.col("train_pnl")).alias("loss"), *PARAMETERS))
    return scored.groupBy("week_start").agg(best.alias("_b")).select("week_start", "_b.*")
