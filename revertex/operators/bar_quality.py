"""Views over the clean bars: session summaries, coarser bars, liquidity and data quality.

All of these aggregate per (symbol, session) or per symbol, with partial
(map-side) aggregation, so their shuffles carry one row per group and task
rather than one row per bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revertex.functions.columns import day_sequence, dbl, is_weekday, normalize_symbol
from revertex.sources.bar_files import path_symbol
from revertex.sources.bars import PRICE_COLUMNS, session_hours

PRICE_ONLY = ["open", "high", "low", "close"]


def session_summary(bars: DataFrame) -> DataFrame:
    """Per ticker-day: counts, first and last time, range, close, volume and max_len."""
    per = bars.groupBy("symbol", "session").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min_by("ts", "bar_idx").alias("first_ts"),
        F.max_by("ts", "bar_idx").alias("last_ts"),
        F.min_by("open", "bar_idx").alias("day_open"),
        F.max("high").alias("day_high"),
        F.min("low").alias("day_low"),
        F.max_by("close", "bar_idx").alias("day_close"),
        F.sum("volume").alias("total_volume"),
        F.median("volume").alias("median_volume"),
    )
    return per.withColumn(
        "max_len", F.max("n_bars").over(Window.partitionBy("session"))
    )


def bucket_start(width_minutes: int) -> Column:
    """Start of a bar's bucket; buckets start at multiples of the width after midnight."""
    minute = F.floor(F.col("ms_of_day") / (60_000 * width_minutes)) * width_minutes
    return F.timestamp_add("MINUTE", minute, F.col("session").cast("timestamp_ntz"))


def bucket_values() -> list[Column]:
    """The values of a coarser bar, from the bars of its bucket."""
    return [
        F.min_by("open", "bar_idx").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_idx").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
    ]


def resample_bars(bars: DataFrame, width_minutes: int = 5) -> DataFrame:
    """OHLCV bars of ``width_minutes``."""
    return bars.groupBy("symbol", "session", bucket_start(width_minutes).alias("bucket_ts")).agg(*bucket_values())


def liquidity_filter(bars: DataFrame, min_volume: float = 1_000_000.0) -> DataFrame:
    """Symbols whose mean session volume is strictly above ``min_volume``."""
    per_session = bars.groupBy("symbol", "session").agg(
        F.coalesce(F.sum("volume"), dbl(0.0)).alias("v")
    )
    return (
        per_session.groupBy("symbol")
        .agg(F.avg("v").alias("avg_session_volume"), F.count(F.lit(1)).alias("n_sessions"))
        .where(F.col("avg_session_volume") > dbl(min_volume))
    )


def approx_session_median_volume(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median volume per ticker-day from a mergeable quantile sketch.

    ``percentile_approx`` returns an actual input value whose rank error is
    at most n / accuracy, so the default keeps it well within 1% of the count
    while the sketch stays a fixed size however many bars a group holds.
    """
    return (
        bars.where(F.col("volume").isNotNull())
        .groupBy("symbol", "session")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("volume", 0.5, accuracy).alias("approx_median"),
        )
    )


def drop_bad_prices(bars: DataFrame) -> DataFrame:
    """Bars whose four prices are all present and above zero; nothing renumbered."""
    ok = None
    for c in PRICE_ONLY:
        cond = F.coalesce(F.col(c) > 0, F.lit(False))
        ok = cond if ok is None else ok & cond
    return bars.where(ok).select(
        "symbol", "session", "bar_idx", "ts", *PRICE_COLUMNS
    )


def conflicting_bars(bars: DataFrame) -> DataFrame:
    """Bar times delivered more than once with differing values, NULL equal to NULL."""
    values = F.struct(*PRICE_COLUMNS)
    return (
        bars.groupBy("symbol", "session", "ts")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.to_json(values)).alias("n_versions"),
        )
        .where(F.col("n_versions") > 1)
    )


def bar_quality_report(
    chosen_files: DataFrame, parsed_rows: DataFrame, bars: DataFrame
) -> DataFrame:
    """Data-quality counts per chosen file, from raw rows to kept bars.

    ``parsed_rows`` is ``parse_bar_times`` output keyed by the chosen file
    (``chosen_rows``) and ``bars`` the clean bars.
    """
    raw = parsed_rows.groupBy("symbol", "session").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("ts").isNull()).alias("no_time"),
        F.count_if(F.col("ts").isNotNull() & ~session_hours()).alias("out_of_hours"),
    )
    repeated = F.count(F.lit(1)).over(Window.partitionBy("symbol", "session", "ts")) > 1
    bad_price = None
    for c in PRICE_ONLY:
        cond = F.coalesce(F.col(c) <= 0, F.lit(False))
        bad_price = cond if bad_price is None else bad_price | cond
    kept = (
        bars.withColumn("_rep", repeated)
        .groupBy("symbol", "session")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.count_if(F.col("close").isNull()).alias("null_close"),
            F.count_if(bad_price).alias("bad_price"),
            F.count_if(F.coalesce(F.col("high") < F.col("low"), F.lit(False))).alias("high_below_low"),
            F.count_if("_rep").alias("repeated_ts"),
        )
    )
    counts = ["raw_rows", "no_time", "out_of_hours", "bars", "null_close", "bad_price",
              "high_below_low", "repeated_ts"]
    return (
        chosen_files.select("symbol", "session")
        .join(raw, ["symbol", "session"], "left")
        .join(kept, ["symbol", "session"], "left")
        .select("symbol", "session",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


def bar_coverage(bars: DataFrame, symbols: DataFrame, market_calendar: DataFrame) -> DataFrame:
    """Expected against delivered minutes per listed symbol and exchange session.

    ``symbols`` holds one normalised ticker per row.  The calendar is bounded
    by the exchange's sessions, so it is broadcast.
    """
    span = bars.agg(F.min("session").alias("a"), F.max("session").alias("b"))
    first, last = span.select("a").scalar(), span.select("b").scalar()
    sessions = market_calendar.where(F.col("session").between(first, last)).select(
        "session", "open_ts", "close_ts",
        (F.timestamp_diff("MINUTE", F.col("open_ts"), F.col("close_ts")) + 1).alias("expected"),
    )
    present = (
        bars.select(normalize_symbol("symbol").alias("symbol"), "session", "ts")
        .join(F.broadcast(sessions), "session")
        .where(F.col("ts").between(F.col("open_ts"), F.col("close_ts")))
        .groupBy("symbol", "session")
        .agg(F.count_distinct("ts").alias("present"))
    )
    days = symbols.select(
        "symbol", F.explode(day_sequence(first, last)).alias("session")
    ).join(F.broadcast(sessions.select("session", "expected")), "session")
    return (
        days.join(present, ["symbol", "session"], "left")
        .select(
            "symbol", "session",
            F.col("expected").cast("bigint").alias("expected"),
            F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        )
        .withColumn("missing", F.col("expected") - F.col("present"))
    )


def ticker_delivery_profile(bar_files: DataFrame, minute_bars: DataFrame,
                            chosen_files: DataFrame) -> DataFrame:
    """Raw rows and candidate files per ticker, to size and balance the ingest.

    Rows are counted per file first (partial aggregation on ``file_path``),
    so a hot ticker never sends its raw rows to one task.
    """
    files = (
        bar_files.select(path_symbol("path").alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .groupBy("symbol").agg(F.count(F.lit(1)).alias("n_files"))
    )
    per_file = minute_bars.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    chosen = chosen_files.select(F.col("path").alias("file_path"), F.lit(True).alias("_chosen"))
    rows = (
        per_file.join(chosen, "file_path", "left")
        .groupBy(path_symbol("file_path").alias("symbol"))
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum(F.when(F.col("_chosen"), F.col("rows"))).alias("chosen_rows"),
        )
    )
    total = minute_bars.agg(F.count(F.lit(1)).cast("double")).scalar()
    return files.join(rows, "symbol", "left").select(
        "symbol", "n_files",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.try_divide(F.coalesce("n_rows", F.lit(0)).cast("double"), total).alias("row_share"),
        F.coalesce("chosen_rows", F.lit(0)).cast("bigint").alias("chosen_rows"),
    )


def select_period(bars: DataFrame, ranks: DataFrame, first: str, last: str) -> DataFrame:
    """Bars of listed tickers within [first, last], with each ticker's universe rank."""
    return (
        bars.where(F.col("session").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        .join(ranks, "symbol")
        .select("symbol", "symbol_rank", "session", "bar_idx", "ts", *PRICE_COLUMNS)
    )


def trading_calendar(market_calendar: DataFrame, first: str, last: str) -> DataFrame:
    """Every weekday of [first, last], marked open or closed by the exchange calendar."""
    a, b = F.lit(first).cast("date"), F.lit(last).cast("date")
    days = market_calendar.sparkSession.range(1).select(
        F.explode(day_sequence(a, b)).alias("session")
    ).where(is_weekday("session"))
    open_days = market_calendar.select("session", "close_ts")
    return days.join(F.broadcast(open_days), "session", "left").select(
        "session", F.col("close_ts").isNotNull().alias("is_open"), "close_ts"
    )


__all__ = [
    "session_summary", "resample_bars", "liquidity_filter", "approx_session_median_volume",
    "drop_bad_prices", "conflicting_bars", "bar_quality_report", "bar_coverage",
    "ticker_delivery_profile", "select_period", "trading_calendar",
]


def price_spikes(bars: DataFrame, trades: DataFrame, k: float = 2.0) -> DataFrame:
    """Bars with a price above ``k`` times, or below one ``k``-th of, their session's median close.

    ``fills_trade`` tells whether the trade of that symbol and session was filled at a price
    of this bar.  Prices that are missing or not above zero are no spikes.
    """
    session = Window.partitionBy("symbol", "session")
    level = F.median(F.when(F.col("close") > 0, F.col("close"))).over(session)
    last_close = F.max(F.when(F.col("close").isNotNull(), F.col("bar_idx"))).over(session)
    far = F.lit(False)
    for c in PRICE_ONLY:
        price, median = F.col(c), F.col("median_close")
        far = far | F.coalesce((price > 0) & ((price > dbl(k) * median) | (price < median / dbl(k))), F.lit(False))
    spikes = bars.withColumns({"median_close": level, "_last": last_close}).where(far)
    fills = trades.select("symbol", "session", "entry_idx", "exit_idx", "exit_reason")
    exit_idx = F.when(F.col("exit_reason") == "close", F.col("_last")).otherwise(F.col("exit_idx"))
    filled = F.col("bar_idx").isin(F.col("entry_idx"), exit_idx)
    return spikes.join(fills, ["symbol", "session"], "left").select(
        "symbol", "session", "bar_idx", "ts", *PRICE_ONLY, "median_close", F.coalesce(filled, F.lit(False)).alias("fills_trade")
    )
