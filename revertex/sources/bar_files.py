"""The bar folder listing: which file to read for each ticker-day.

A ticker-day may be delivered as several files.  Exactly one is read: the best
extension (``parquet``, then ``parq``, then ``csv``, then anything else), ties
going to the smallest path in byte order.  The choice depends on the listing
alone, so it is a small aggregation over ``bar_files`` that never touches the
bar rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revertex.functions.columns import col_

# Extension priority of bar files, best first; any other extension ranks last.
EXTENSION_PRIORITY = ["parquet", "parq", "csv"]


def path_symbol(path) -> Column:
    """The folder after ``bars/``; NULL when the path has no such folder."""
    s = F.regexp_extract(col_(path), r"^bars/([^/]+)/", 1)
    return F.when(s != "", s)


def path_file_name(path) -> Column:
    return F.regexp_extract(col_(path), r"([^/]+)$", 1)


def path_session(path) -> Column:
    """The session named by the first run of exactly eight digits in the file name."""
    digits = F.regexp_extract(path_file_name(path), r"(^|[^0-9])([0-9]{8})([^0-9]|$)", 2)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def path_extension(path) -> Column:
    """Text after the file name's last dot, case kept; empty when there is none."""
    return F.regexp_extract(path_file_name(path), r"\.([^.]*)$", 1)


def extension_rank(path) -> Column:
    ext = path_extension(path)
    rank = F.lit(len(EXTENSION_PRIORITY))
    for i, e in reversed(list(enumerate(EXTENSION_PRIORITY))):
        rank = F.when(ext == e, F.lit(i)).otherwise(rank)
    return rank


def keyed_files(bar_files: DataFrame) -> DataFrame:
    """Listing rows with the symbol and session their path names; unnamed paths dropped."""
    return (
        bar_files.select(
            "path", "size_bytes", "modified_ts",
            path_symbol("path").alias("symbol"),
            path_session("path").alias("session"),
            extension_rank("path").alias("ext_rank"),
        )
        .where(F.col("symbol").isNotNull() & F.col("session").isNotNull())
    )


def select_bar_files(bar_files: DataFrame) -> DataFrame:
    """One row per (symbol, session): the chosen ``path`` and the number of candidates.

    ``min`` over ``struct(ext_rank, path)`` is an ordinary partial aggregate, so
    the listing is combined map-side before the shuffle on the ticker-day key.
    """
    best = F.min(F.struct("ext_rank", "path"))
    return (
        keyed_files(bar_files)
        .groupBy("symbol", "session")
        .agg(best["path"].alias("path"), F.count(F.lit(1)).alias("n_candidates"))
    )


def late_bar_files(bar_files: DataFrame) -> DataFrame:
    """Files modified a day or more after their session, and whether they are the file read."""
    files = keyed_files(bar_files)
    chosen = select_bar_files(bar_files).select("path", F.lit(True).alias("is_chosen"))
    late = files.where(F.to_date("modified_ts") > F.col("session"))
    return (
        late.join(chosen, "path", "left")
        .select(
            "path", "symbol", "session", "modified_ts",
            F.datediff(F.to_date("modified_ts"), F.col("session")).alias("delay_days"),
            F.coalesce("is_chosen", F.lit(False)).alias("is_chosen"),
        )
    )
