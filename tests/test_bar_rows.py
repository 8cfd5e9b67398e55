"""Bar ingest on a handful of hand-built raw rows, odd ones included."""

import datetime as dt
import math

from revertex.sources.bars import ingest_bars, parse_bar_times
from revertex.sources.bar_files import select_bar_files
from revertex.sources.tables import BAR_FILES, MINUTE_BARS

NAN = float("nan")
T = dt.datetime


def raw(spark, rows):
    return spark.createDataFrame(rows, MINUTE_BARS)


def test_both_layouts_offsets_and_bad_times(spark):
    rows = [
        # Layout A: 09:30 is 34,200,000 ms; a malformed day falls back to the text time.
        ("f", "20240103", 34_200_000, None, 1.0, 2.0, 0.5, 1.5, 10.0),
        ("f", "2024013", 34_260_000, "2024-01-03 09:31:00", 1.0, 2.0, 0.5, 1.5, NAN),
        # Layout B forms: 'T', no seconds, a -05:00 offset kept as wall-clock time, and 'N/A'.
        ("f", None, None, "2024-01-03T09:32:00", NAN, None, 0.5, 1.5, 5.0),
        ("f", None, None, "2024-01-03 09:33", 1.0, 2.0, 0.5, 1.5, 5.0),
        ("f", None, None, "2024-01-03 09:34:00-05:00", 1.0, 2.0, 0.5, 1.5, 5.0),
        ("f", None, None, "N/A", 1.0, 2.0, 0.5, 1.5, 5.0),
    ]
    got = parse_bar_times(raw(spark, rows)).collect()
    assert [r["ts"] for r in got] == [
        T(2024, 1, 3, 9, 30), T(2024, 1, 3, 9, 31), T(2024, 1, 3, 9, 32), T(2024, 1, 3, 9, 33),
        T(2024, 1, 3, 9, 34), None]
    assert got[1]["volume"] is None and got[2]["open"] is None
    assert not any(isinstance(v, float) and math.isnan(v) for r in got for v in r)


def test_chosen_file_hours_and_numbering(spark):
    files = spark.createDataFrame([
        ("bars/ABC/ABC_20240103.csv", 10, T(2024, 1, 3, 17)),
        ("bars/ABC/ABC_20240103.parquet", 10, T(2024, 1, 3, 17)),
        ("bars/ABC/ABC_r00001_20240103.parquet", 10, T(2024, 1, 9, 17)),
        ("bars/ABC/ABC_20240103.meta.json", 1, T(2024, 1, 3, 17)),
    ], BAR_FILES)
    chosen = select_bar_files(files).collect()
    assert [(r["path"], r["n_candidates"]) for r in chosen] == [("bars/ABC/ABC_20240103.parquet", 4)]
    p = "bars/ABC/ABC_20240103.parquet"
    rows = [
        (p, "20240103", 34_140_000, None, 1.0, 1.0, 1.0, 1.0, 1.0),   # 09:29, dropped
        (p, "20240103", 57_600_000, None, 2.0, 2.0, 2.0, 2.0, 2.0),   # 16:00, kept
        (p, "20240103", 57_660_000, None, 3.0, 3.0, 3.0, 3.0, 3.0),   # 16:01, dropped
        (p, "20240103", 34_200_000, None, 4.0, 4.0, 4.0, 4.0, 9.0),   # 09:30, repeated time
        (p, "20240103", 34_200_000, None, 4.0, 4.0, 4.0, 4.0, None),  # the repeat, null volume first
        (p, "20240103", 34_200_000, None, 4.0, 4.0, 4.0, 4.0, 9.0),   # an exact copy, kept
        ("bars/ABC/ABC_20240103.csv", None, None, "2024-01-03 10:00:00", 5.0, 5.0, 5.0, 5.0, 5.0),
    ]
    bars = ingest_bars(raw(spark, rows), files).orderBy("bar_idx").collect()
    assert [(r["bar_idx"], r["ts"].time(), r["volume"]) for r in bars] == [
        (0, dt.time(9, 30), None), (1, dt.time(9, 30), 9.0), (2, dt.time(9, 30), 9.0),
        (3, dt.time(16, 0), 2.0)]
    assert bars[3]["ms_of_day"] == 57_600_000 and bars[0]["symbol"] == "ABC"
    assert bars[0]["session"] == dt.date(2024, 1, 3)
