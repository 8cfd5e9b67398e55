"""Jobs over the raw bar files: each takes a session and the folder of raw tables.

Every function here reads the raw tables (``bar_files``, ``minute_bars`` and,
where named, ``universe`` and ``market_calendar``) from ``data_dir`` and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revertex.operators import bar_quality as q
from revertex.operators.activity import ActivitySummaries
from revertex.sources import bar_files as bf
from revertex.operators.trade_analytics import unique_trades
from revertex.session import cut_lineage, new_dir, setting, stored
from revertex.sources import bars as sb
from revertex.sources.bar_folder import list_bar_files, read_bar_rows
from revertex.sources.bar_table import BarTable, deliveries
from revertex.sources.redelivery import redelivery_changes as _redelivery_changes
from revertex.sources.tables import Tables
from revertex.sources.universe import universe_ranks
from revertex.sources.universe import universe_reconcile as _reconcile

#: Spark counts 4 MB for opening a file, and so would start a task for every 32 bar files.
SMALL_FILES = ("spark.sql.files.openCostInBytes", str(128 * 1024))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sb.ingest_bars(t.minute_bars, t.bar_files)


def select_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one file read per ticker-day, with the number of candidate files."""
    return bf.select_bar_files(Tables(spark, data_dir).bar_files)


def empty_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen files that yield no timed row: the quarantine list."""
    t = Tables(spark, data_dir)
    return sb.empty_bar_files(t.minute_bars, t.bar_files)


def parse_bar_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw bar row with its wall-clock time, from either file layout."""
    return sb.parse_bar_times(Tables(spark, data_dir).minute_bars)


def ingest_bars(spark: SparkSession, data_dir: str, root: str | None = None, sessions_per_job: int = 250) -> DataFrame:
    """The clean, indexed minute-bar table, stored partitioned by session.

    The table is new unless ``root`` names one that an earlier run began: then
    the sessions that it lacks are written.  The chosen files that yield no rows
    are listed beside the bars in ``quarantine``.
    """
    t = Tables(spark, data_dir)
    table = BarTable(spark, root or new_dir(spark, "bars_table"))
    table.build(t.minute_bars, t.bar_files, sessions_per_job)
    return table.read()


def load_bar_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The clean bars of a vendor's folder of Parquet and CSV files, of mixed layouts and some corrupt.

    The chosen files that yield no bars are listed in ``empty_files`` of
    ``out_dir``, a new folder of the shared folder by default.
    """
    with setting(spark, *SMALL_FILES):
        listing = cut_lineage(list_bar_files(spark, folder))
        rows = cut_lineage(read_bar_rows(spark, folder))  # parsed once for the bars and the list
    stored(sb.empty_bar_files(rows, listing), f"{out_dir or new_dir(spark, 'bar_folder')}/empty_files")
    return sb.ingest_bars(rows, listing)


def load_ticker_days(spark: SparkSession, folder: str, tickers: list[str] | None = None, first: str | None = None,
                     last: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The clean bars of some tickers and days of a vendor's folder, from these files alone.

    All tickers are read by default, and the latest session.  The listing settles which
    file counts for a ticker-day, so no other file is opened.  The files opened are listed
    in ``opened_files`` of ``out_dir``, a new folder of the shared folder by default.  A
    ticker-day without a readable file gives no bars.
    """
    with setting(spark, *SMALL_FILES):
        listing = cut_lineage(list_bar_files(spark, folder))
    chosen = bf.select_bar_files(listing)
    latest = None if first and last else chosen.agg(F.max("session")).first()[0]
    day = F.col("session").between(F.lit(first or latest).cast("date"), F.lit(last or latest).cast("date"))
    wanted = chosen.where(day if tickers is None else day & F.col("symbol").isin(tickers))
    opened = stored(wanted.select("symbol", "session", "path"), f"{out_dir or new_dir(spark, 'ticker_days')}/opened_files")
    # One path per wanted ticker-day: Spark's own file listing is as long.
    rows = read_bar_rows(spark, folder, [r["path"] for r in opened.select("path").collect()])
    return sb.ingest_bars(rows, listing.join(opened.select("path"), "path", "left_semi"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.session_summary(clean_bars(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str, width_minutes: int = 5) -> DataFrame:
    return q.resample_bars(clean_bars(spark, data_dir), width_minutes)


def liquidity_filter(spark: SparkSession, data_dir: str, min_volume: float = 1_000_000.0) -> DataFrame:
    return q.liquidity_filter(clean_bars(spark, data_dir), min_volume)


def approx_session_median_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.approx_session_median_volume(clean_bars(spark, data_dir))


def drop_bad_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.drop_bad_prices(clean_bars(spark, data_dir))


def conflicting_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.conflicting_bars(clean_bars(spark, data_dir))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    chosen = bf.select_bar_files(t.bar_files)
    rows = sb.chosen_rows(t.minute_bars, t.bar_files)
    # The kept bars come from the same parsed rows, so both counts share one scan.
    return q.bar_quality_report(chosen, rows, sb.index_bars(rows.where(sb.session_hours())))


def bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    symbols = universe_ranks(t.universe).select("symbol")
    # The session bounds and the delivered minutes both read the bars: checkpoint them once.
    return q.bar_coverage(cut_lineage(clean_bars(spark, data_dir)), symbols, t.market_calendar)


def late_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return bf.late_bar_files(Tables(spark, data_dir).bar_files)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars that re-sent files would add, remove or change."""
    t = Tables(spark, data_dir)
    return _redelivery_changes(t.minute_bars, t.bar_files)


def ticker_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return q.ticker_delivery_profile(t.bar_files, t.minute_bars, bf.select_bar_files(t.bar_files))


def universe_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _reconcile(t.universe, bf.select_bar_files(t.bar_files))


def select_period(spark: SparkSession, data_dir: str,
                  first: str = "2024-01-02", last: str = "2024-01-31") -> DataFrame:
    t = Tables(spark, data_dir)
    return q.select_period(clean_bars(spark, data_dir), universe_ranks(t.universe), first, last)


def trading_calendar(spark: SparkSession, data_dir: str,
                     first: str = "2024-01-01", last: str = "2024-12-31") -> DataFrame:
    return q.trading_calendar(Tables(spark, data_dir).market_calendar, first, last)


def bars_upsert(spark: SparkSession, data_dir: str, cutoff: str | None = None,
                days_per_batch: int = 7, root: str | None = None) -> DataFrame:
    """Apply the bar files delivered up to ``cutoff`` in batches of delivery days; return the table.

    Files with ``modified_ts <= cutoff`` (every file when ``cutoff`` is None)
    are grouped into batches of ``days_per_batch`` delivery days and merged in
    delivery order.  The table is new unless ``root`` names an earlier one: batches
    in its ledger are skipped, so a rerun resumes after the last committed batch.
    """
    t = Tables(spark, data_dir)
    files = t.bar_files
    if cutoff is not None:
        files = files.where(F.col("modified_ts") <= F.lit(cutoff).cast("timestamp_ntz"))
    day = F.to_date("modified_ts")
    first = F.lit(files.agg(F.min(day)).first()[0]).cast("date")
    # Files without a delivery time come first.
    batch = F.coalesce(F.floor(F.datediff(day, first) / days_per_batch), F.lit(-1)).cast("int")
    table = BarTable(spark, root or new_dir(spark, "bars_upsert"))
    new = files.withColumn("_batch", batch).join(table.ledger().select("path"), "path", "left_anti")
    # All rows are read once and laid out by batch, so each merge reads only its own.
    delivered = stored(deliveries(t.minute_bars, new), new_dir(spark, "deliveries"), "_batch")
    for (b,) in delivered.select("_batch").distinct().orderBy("_batch").collect():
        table.apply(delivered.where(F.col("_batch") == b))
    return table.read()


def activity_by_period(spark: SparkSession, data_dir: str, periods: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Typical and peak minute volume, and trading runs, per ticker and period.

    Days that ``root`` lacks are summarised first; the periods are then answered from the
    stored summaries.  ``root`` is a new folder of the shared folder by default, and
    ``periods`` are every week and the whole span.
    """
    t = Tables(spark, data_dir)
    summaries = ActivitySummaries(spark, root or new_dir(spark, "activity"))
    summaries.add_days(clean_bars(spark, data_dir), unique_trades(t.trade_log))
    return summaries.by_period(periods)
