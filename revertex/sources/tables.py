"""Declared schemas of the raw inputs and a reader that applies them.

Schemas are declared, never inferred: inference reads data on the driver's
behalf and can disagree between files, which at scale silently changes types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One row per row of a vendor bar file; ``file_path`` names the file.
MINUTE_BARS = _schema(
    ("file_path", _S), ("date", _S), ("ms_of_day", _L), ("timestamp", _S),
    ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("volume", _D),
)
# The folder listing of the bar files.
BAR_FILES = _schema(("path", _S), ("size_bytes", _L), ("modified_ts", _TS))
# The ordered ticker list of a run.
UNIVERSE = _schema(("symbol", _S), ("symbol_rank", _I))
# Stored equity points of earlier runs.
EQUITY_CURVES = _schema(("portfolio_id", _S), ("ts", _TS), ("equity", _D))
# Round-trip trades of earlier runs.
TRADE_LOG = _schema(
    ("trade_id", _L), ("portfolio_id", _S), ("symbol", _S),
    ("entry_time", _TS), ("exit_time", _TS), ("entry_price", _D), ("exit_price", _D),
    ("shares", _L), ("pnl", _D), ("pnl_pct", _D), ("z_score", _D), ("exit_reason", _S),
)
# Daily benchmark index returns.
INDEX_RETURNS = _schema(("index_code", _S), ("session", _DATE), ("ret", _D))
# Exchange sessions.
MARKET_CALENDAR = _schema(
    ("session", _DATE), ("open_ts", _TS), ("close_ts", _TS), ("status", _S),
)

SCHEMAS = {
    "minute_bars": MINUTE_BARS,
    "bar_files": BAR_FILES,
    "universe": UNIVERSE,
    "equity_curves": EQUITY_CURVES,
    "trade_log": TRADE_LOG,
    "index_returns": INDEX_RETURNS,
    "market_calendar": MARKET_CALENDAR,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
