"""Per-session rolling indicators of the minute bars.

Frames count rows, not minutes, and never cross a session.  Every window here
shares the partitioning ``(symbol, session)`` and the order ``bar_idx``, so the
whole block runs after a single exchange and sort of the bars (and after none
when the bars come straight from ``ingest_bars``, which is already partitioned
that way).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revertex.functions.columns import dbl, fill_gaps
from revertex.params import DEFAULT, StrategyParams

KEYS = ["symbol", "session"]


def session_windows(keys=KEYS, order="bar_idx"):
    ordered = Window.partitionBy(*keys).orderBy(order)
    return {
        "ordered": ordered,
        "upto": ordered.rowsBetween(Window.unboundedPreceding, 0),
        "all": ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
        "whole": Window.partitionBy(*keys),
        "trailing": lambda n: ordered.rowsBetween(-(n - 1), 0),
    }


def indicator_frame(
    bars: DataFrame, params: StrategyParams = DEFAULT, causal: bool = False, keys=KEYS
) -> DataFrame:
    """``bars`` plus ret, roll_mean, roll_std, z, vol15, tr, atr and volatility.

    ``causal=True`` fills gaps only from earlier rows, so no indicator of a bar
    depends on a later bar of the session.
    """
    w = session_windows(keys)
    n, floor = params.lookback, params.std_floor
    close = F.col("close")

    filled_close = F.last(close, ignorenulls=True).over(w["upto"])
    # Trailing statistics need all n closes of the frame to be present.
    full = F.count(close).over(w["trailing"](n)) == n
    staged = (
        bars.withColumn("_fc", filled_close)
        .withColumn("_prev", F.lag("close").over(w["ordered"]))
        .withColumn("roll_mean", F.when(full, F.avg(close).over(w["trailing"](n))))
        .withColumn(
            "_std", F.nullif(F.when(full, F.stddev_pop(close).over(w["trailing"](n))), dbl(0.0))
        )
        .withColumn("vol15", F.avg("volume").over(w["trailing"](params.volume_window)))
        .withColumn(
            "tr",
            F.greatest(
                F.abs(F.col("high") - F.col("low")),
                F.abs(F.col("high") - F.coalesce("_prev", close)),
                F.abs(F.col("low") - F.coalesce("_prev", close)),
            ),
        )
    )
    out = (
        staged.withColumn(
            "ret",
            F.coalesce(F.try_divide(F.col("_fc"), F.lag("_fc").over(w["ordered"])) - 1, dbl(0.0)),
        )
        .withColumn("roll_std", fill_gaps("_std", w["upto"], w["all"], floor, backward=not causal))
        .withColumn(
            "atr",
            F.coalesce(F.avg("tr").over(w["trailing"](params.atr_window)), dbl(params.atr_floor)),
        )
    )
    ratio = F.try_divide(F.col("atr"), close)
    finite = F.when(~F.isnan(ratio) & (F.abs(ratio) != F.lit(float("inf"))), ratio)
    return (
        out.withColumn("_vr", finite)
        .withColumn(
            "volatility",
            fill_gaps("_vr", w["upto"], w["all"], params.vol_floor, backward=not causal),
        )
        .withColumn("z", (close - F.col("roll_mean")) / F.col("roll_std"))
        .drop("_fc", "_prev", "_std", "_vr")
    )


INDICATOR_COLUMNS = [
    "symbol", "session", "bar_idx", "ts", "close",
    "ret", "roll_mean", "roll_std", "z", "vol15", "atr", "volatility",
]


def intraday_indicators(bars: DataFrame, params: StrategyParams = DEFAULT) -> DataFrame:
    """The indicator table: one row per bar with its rolling indicators."""
    return indicator_frame(bars, params).select(*INDICATOR_COLUMNS)
