"""Does the strategy's signal hold: what bars earn later, by their z-score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revertex.functions.columns import is_valid_price
from revertex.operators.indicators import indicator_frame, session_windows
from revertex.operators.ranking import rows_below
from revertex.params import DEFAULT, StrategyParams


def zscore_deciles(bars: DataFrame, params: StrategyParams = DEFAULT) -> DataFrame:
    """The later return of bars by decile of their z-score, over all symbols and sessions together.

    A bar's later return runs from the open of the next bar to the session's last close.
    Equal z-scores, to six decimals, share a decile.  Bars are summed up per z-score
    first, so only one row for each z-score is ranked.
    """
    w = session_windows()
    fill, last = F.lead("open").over(w["ordered"]), F.last("close", ignorenulls=True).over(w["all"])
    later = F.when(is_valid_price("_fill"), F.col("_last") / F.col("_fill") - 1)
    frame = indicator_frame(bars, params).withColumns({"_fill": fill, "_last": last}).where("z is not null")
    per_z = frame.select(F.round("z", 6).alias("z"), later.alias("ret")).groupBy("z").agg(
        F.count(F.lit(1)).alias("n"), F.count("ret").alias("n_returns"), F.sum("ret").alias("ret"), F.count_if(F.col("ret") > 0).alias("wins")
    )
    decile = (F.floor(10 * F.col("below") / F.col("total")) + 1).cast("int")
    n = F.sum("n_returns")
    return rows_below(per_z, "z", "n").groupBy(decile.alias("decile")).agg(
        F.sum("n").alias("n_bars"), F.min("z").alias("min_z"), F.max("z").alias("max_z"), n.alias("n_returns"),
        F.try_divide(F.sum("ret"), n).alias("avg_return"), F.try_divide(F.sum("wins"), n).alias("win_rate"),
    )
