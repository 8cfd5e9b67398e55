"""The run's ordered ticker list.

Tickers may be typed in lower case, padded with spaces or listed twice.  They
are trimmed and upper-cased; a ticker listed twice keeps its lowest rank, and
a lower rank gets capital first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revertex.functions.columns import normalize_symbol


def universe_ranks(universe: DataFrame) -> DataFrame:
    """One row per normalised symbol with its lowest ``symbol_rank``."""
    return (
        universe.select(normalize_symbol("symbol").alias("symbol"), "symbol_rank")
        .groupBy("symbol")
        .agg(F.min("symbol_rank").alias("symbol_rank"))
    )


def universe_reconcile(universe: DataFrame, chosen_files: DataFrame) -> DataFrame:
    """The ticker list against the bar folder: unlisted, unlisted-with-data and repeated tickers.

    ``chosen_files`` is the output of ``select_bar_files``.  Symbols compare
    after trimming and upper-casing on both sides.
    """
    listed = (
        universe.select(normalize_symbol("symbol").alias("symbol"), "symbol_rank")
        .groupBy("symbol")
        .agg(F.min("symbol_rank").alias("min_rank"), F.count(F.lit(1)).alias("n_listed"))
    )
    on_disk = (
        chosen_files.select(normalize_symbol("symbol").alias("symbol"))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_sessions"))
    )
    return listed.join(on_disk, "symbol", "full").select(
        "symbol",
        F.col("n_listed").isNotNull().alias("in_universe"),
        F.col("min_rank").cast("int").alias("min_rank"),
        F.coalesce("n_listed", F.lit(0)).cast("bigint").alias("n_listed"),
        F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
    )
