"""A made-up vendor folder: mixed column types, CSV, a corrupt file and one without times."""

import datetime as dt

import pandas as pd

from revertex.plans import bar_jobs


def test_mixed_folder(spark, tmp_path):
    def put(path, rows=None, content=None):
        file = tmp_path / "bars" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        if content is not None:
            file.write_bytes(content)
        else:
            pd.DataFrame(rows).to_parquet(file)

    put("A/A_20240102.parquet", {"volume": [5, 6], "ms_of_day": [34_200_000, 34_260_000], "date": [20240102] * 2, "close": [1.5, None]})
    put("B/B_20240102.csv", content=b"timestamp,close,volume,extra\n2024-01-02 09:31:00-05:00,2.5,7,x\n2024-01-02 09:32,oops,8,x\n1,2\n")
    put("C/C_20240102.parquet", content=b"PAR1 cut off")
    put("C/C_20240102.csv", content=b"timestamp,close\n2024-01-02 09:31:00,1\n")  # not the chosen file
    put("D/D_20240102.parquet", {"close": [1.0]})
    out = str(tmp_path / "out")
    rows = bar_jobs.load_bar_folder(spark, str(tmp_path), out).orderBy("symbol", "bar_idx").collect()
    assert [(r.symbol, r.bar_idx, r.ms_of_day, r.close, r.volume) for r in rows] == [
        ("A", 0, 34_200_000, 1.5, 5.0), ("A", 1, 34_260_000, None, 6.0),
        ("B", 0, 34_260_000, 2.5, 7.0), ("B", 1, 34_320_000, None, 8.0),
    ]
    assert {r.symbol for r in spark.read.parquet(f"{out}/empty_files").collect()} == {"C", "D"}


def test_many_small_files_share_a_task(spark, tmp_path):
    (tmp_path / "bars/AAA").mkdir(parents=True)
    for k in range(400):  # made-up days of one bar each
        day = dt.date(2024, 1, 1) + dt.timedelta(days=k)
        text = f"date,ms_of_day,open\n{day:%Y%m%d},36000000,{k + 1}\n"
        (tmp_path / f"bars/AAA/AAA_{day:%Y%m%d}.csv").write_text(text)
    context = spark.sparkContext
    context.setJobGroup("small-files", "")
    try:
        assert bar_jobs.load_bar_folder(spark, str(tmp_path)).count() == 400
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("small-files") for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= 2 * context.defaultParallelism
