"""Raw vendor bar rows to the clean minute-bar table.

Two file layouts exist.  Layout A carries ``date`` (``yyyyMMdd``) and
``ms_of_day``; layout B carries a text ``timestamp`` in several forms, some with
a UTC offset.  Both become one wall-clock ``ts`` (TIMESTAMP_NTZ, no zone
conversion).  Only the chosen file of each ticker-day is kept, rows outside
09:30-16:00 are dropped, and the rows are numbered per symbol-session.

Scale notes.  The bar rows are joined to the chosen files on ``file_path``:
a file holds a bounded number of rows, so that join has no hot key even when
one ticker's re-deliveries make up a large share of all rows, and rows of
files that are not read are dropped before the shuffle on the ticker-day key.
Adaptive execution broadcasts the chosen-file list when its measured size is
under the broadcast threshold and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revertex.functions.columns import at_time_of_day, nan_to_null
from revertex.sources.bar_files import select_bar_files

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["symbol", "session", "bar_idx", "ts", *PRICE_COLUMNS, "ms_of_day"]

# Layout B text times: date, a space or 'T', then HH:mm with optional :ss.
_TEXT_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2})?"


def layout_a_time(date, ms_of_day) -> Column:
    """Midnight of a valid ``yyyyMMdd`` day plus ``ms_of_day`` milliseconds, else NULL."""
    day = F.when(date.rlike(r"^[0-9]{8}$"), F.try_to_date(date, "yyyyMMdd"))
    return F.when(
        day.isNotNull() & ms_of_day.isNotNull(),
        F.timestamp_add("MILLISECOND", ms_of_day, day.cast("timestamp_ntz")),
    )


def layout_b_time(text) -> Column:
    """Wall-clock time of a text timestamp; a trailing offset is ignored, not applied."""
    hhmm = F.regexp_extract(text, _TEXT_TIME, 2)
    secs = F.regexp_extract(text, _TEXT_TIME, 3)
    clean = F.concat(
        F.regexp_extract(text, _TEXT_TIME, 1), F.lit(" "), hhmm,
        F.when(secs == "", F.lit(":00")).otherwise(secs),
    )
    return F.when(hhmm != "", clean.try_cast("timestamp_ntz"))


def parse_bar_times(minute_bars: DataFrame) -> DataFrame:
    """Every raw row with its wall-clock ``ts`` and conformed price columns.

    Missing price columns become NULL and NaN becomes NULL.  A ``timestamp``
    column already typed as a timestamp is taken as wall-clock time.
    """
    fields = {f.name: f.dataType for f in minute_bars.schema.fields}

    def maybe(name, dtype):
        return F.col(name).cast(dtype) if name in fields else F.lit(None).cast(dtype)

    date = maybe("date", "string")
    ms = maybe("ms_of_day", "bigint")
    if isinstance(fields.get("timestamp"), (T.TimestampType, T.TimestampNTZType)):
        text_ts = F.col("timestamp").cast("timestamp_ntz")
    else:
        text_ts = layout_b_time(maybe("timestamp", "string"))
    ts = F.coalesce(layout_a_time(date, ms), text_ts)
    return minute_bars.select(
        "file_path",
        ts.alias("ts"),
        *[nan_to_null(maybe(c, "double")).alias(c) for c in PRICE_COLUMNS],
    )


def session_hours(session="session", ts="ts") -> Column:
    """09:30:00 <= ts <= 16:00:00 of the session, both ends included."""
    return F.col(ts).between(at_time_of_day(session, 9, 30), at_time_of_day(session, 16, 0))


def chosen_rows(minute_bars: DataFrame, bar_files: DataFrame) -> DataFrame:
    """Parsed rows of the chosen files, keyed by symbol and session, before the hours filter."""
    chosen = select_bar_files(bar_files).select(
        F.col("path").alias("file_path"), "symbol", "session"
    )
    return parse_bar_times(minute_bars).join(chosen, "file_path")


def index_bars(rows: DataFrame) -> DataFrame:
    """Number a symbol-session's rows from 0 by ts, then the values ascending, NULLs first."""
    w = Window.partitionBy("symbol", "session").orderBy("ts", *PRICE_COLUMNS)
    return rows.select(
        "symbol", "session",
        (F.row_number().over(w) - 1).cast("int").alias("bar_idx"),
        "ts", *PRICE_COLUMNS,
        F.timestamp_diff("MILLISECOND", F.col("session").cast("timestamp_ntz"), F.col("ts"))
        .alias("ms_of_day"),
    )


def ingest_bars(minute_bars: DataFrame, bar_files: DataFrame) -> DataFrame:
    """The clean bar table: one row per kept bar, keyed by (symbol, session, bar_idx)."""
    rows = chosen_rows(minute_bars, bar_files).where(session_hours())
    return index_bars(rows)


def empty_bar_files(minute_bars: DataFrame, bar_files: DataFrame) -> DataFrame:
    """Chosen files that give no row with a valid ts: the ticker-day counts as missing."""
    chosen = select_bar_files(bar_files)
    per_file = parse_bar_times(minute_bars).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("ts").alias("n_timed"),
    )
    return (
        chosen.join(per_file, chosen["path"] == per_file["file_path"], "left")
        .where(F.coalesce("n_timed", F.lit(0)) == 0)
        .select(
            "path", "symbol", "session",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.when(F.coalesce("n_rows", F.lit(0)) == 0, "no_rows").otherwise("no_time").alias("reason"),
        )
    )
