"""Helpers that compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

RAW_TABLES = ["minute_bars", "bar_files", "universe", "equity_curves", "trade_log",
              "index_returns", "market_calendar"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _as_date(v):
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    return v


def close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if type(a) is datetime.date or type(b) is datetime.date:
        return _as_date(a) == _as_date(b)
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a.isoformat() == b.isoformat()
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, columns: list[str],
                keys: list[str] | None = None, rel: float = 1e-7):
    """Same row count and, after sorting by ``keys`` (all columns by default), equal rows."""
    got = spark_df.toPandas()
    want = duckdb_over(data_dir).execute(sql).df()
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    order = keys or columns
    rest = [c for c in columns if c not in order]
    gr, wr = rows_of(got, order + rest), rows_of(want, order + rest)
    bad = [(x, y) for x, y in zip(gr, wr) if not all(close(a, b, rel) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} sql={bad[0][1]}"
