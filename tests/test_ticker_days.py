"""Reading some ticker-days opens their chosen files only."""

import pandas as pd
from pyspark.sql import functions as F

from revertex.plans.bar_jobs import load_ticker_days


def test_only_wanted_chosen_files_are_opened(spark, tmp_path):
    # Made-up bar files; every file that must not be opened holds text that would give other bars.
    good = pd.DataFrame({"date": ["20240103"] * 2, "ms_of_day": [34_200_000, 34_260_000], "close": [10.0, 11.0]})
    wrong = "timestamp,close\n2024-01-03 10:00,99\n2024-01-02 10:00,99\n"
    folder = tmp_path / "vendor"
    for ticker in ("AAA", "BBB.B", "aaa"):
        (folder / "bars" / ticker).mkdir(parents=True)
        for day in ("20240102", "20240103"):
            (folder / "bars" / ticker / f"{ticker}_{day}.csv").write_text(wrong)
    good.to_parquet(folder / "bars/AAA/AAA_20240103.parquet")
    good.to_parquet(folder / "bars/BBB.B/BBB.B_r00001_20240103.parquet")
    (folder / "bars/aaa/aaa_20240103.parquet").write_text("not a table")
    made = load_ticker_days(spark, str(folder), out_dir=str(tmp_path / "out"))
    rows = made.select("symbol", F.col("session").cast("string"), "bar_idx", "close").collect()
    assert sorted(map(tuple, rows)) == [(s, "2024-01-03", i, 10.0 + i) for s in ("AAA", "BBB.B") for i in range(2)]
    opened = spark.read.parquet(str(tmp_path / "out/opened_files")).select("path").collect()
    assert sorted(r.path for r in opened) == [
        "bars/AAA/AAA_20240103.parquet", "bars/BBB.B/BBB.B_r00001_20240103.parquet", "bars/aaa/aaa_20240103.parquet"
    ]
    one = load_ticker_days(spark, str(folder), ["BBB.B"], "2024-01-02", "2024-01-03")
    assert {(r.symbol, str(r.session), r.close) for r in one.collect()} == {
        ("BBB.B", "2024-01-03", 10.0), ("BBB.B", "2024-01-03", 11.0), ("BBB.B", "2024-01-02", 99.0)
    }
    assert load_ticker_days(spark, str(folder), ["CCC"]).count() == 0
