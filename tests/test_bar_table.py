"""The stored bars table equals the batch ingest, whatever the batches, and re-runs change nothing."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from revertex.plans import bar_jobs
from revertex.session import checkpoint_root
from revertex.sources.bar_table import BarTable
from revertex.sources.tables import BAR_FILES, Tables


def fresh_root(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_in_delivery_batches_equals_ingest(spark, odd):
    root = fresh_root(spark, "upsert")
    got = bar_jobs.bars_upsert(spark, odd, days_per_batch=3, root=root)
    assert same_rows(got, bar_jobs.ingest_bars(spark, odd))
    commits = BarTable(spark, root).commits().select("commit_id").distinct().count()
    again = bar_jobs.bars_upsert(spark, odd, days_per_batch=3, root=root)
    assert same_rows(again, got)
    assert BarTable(spark, root).commits().select("commit_id").distinct().count() == commits


def test_upsert_with_cutoff_equals_ingest_over_those_files(spark, odd):
    t = Tables(spark, odd)
    cutoff = t.bar_files.agg(F.percentile_approx("modified_ts", 0.5)).first()[0]
    got = bar_jobs.bars_upsert(spark, odd, cutoff=str(cutoff), root=fresh_root(spark, "cutoff"))
    from revertex.sources.bars import ingest_bars
    early = t.bar_files.where(F.col("modified_ts") <= F.lit(cutoff))
    assert same_rows(got, ingest_bars(t.minute_bars, early))


def test_late_better_file_replaces_a_ticker_day_whole(spark, odd):
    t = Tables(spark, odd)
    table = BarTable(spark, fresh_root(spark, "replace"))
    files = t.bar_files.cache()
    csv = files.where(F.col("path").endswith(".csv"))
    rest = files.where(~F.col("path").endswith(".csv"))
    # Deliver the CSV copies first, then the rest: parquet copies must replace them.
    for batch in (csv, rest, csv):
        rows = t.minute_bars.join(batch.select(F.col("path").alias("file_path")), "file_path", "left_semi")
        table.upsert(batch, rows)
    assert same_rows(table.read(), bar_jobs.ingest_bars(spark, odd))


def test_build_resumes_and_matches_ingest(spark, odd):
    root = fresh_root(spark, "build")
    t = Tables(spark, odd)
    table = BarTable(spark, root)
    table.build(t.minute_bars, t.bar_files, sessions_per_job=4)
    written = table.commits().count()
    table.build(t.minute_bars, t.bar_files, sessions_per_job=4)
    assert table.commits().count() == written
    assert same_rows(table.read(), bar_jobs.ingest_bars(spark, odd))


def test_stopped_build_resumes(spark, odd):
    """Two sessions are taken out of the record, as if the build had stopped before them."""
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    want = bar_jobs.ingest_bars(spark, odd, f"{root}/whole")
    table, half = BarTable(spark, f"{root}/whole"), BarTable(spark, f"{root}/half")
    some = sorted(r.session for r in table.commits().select("session").distinct().collect())[2:]
    kept = F.col("session").isin(some)
    table.commits().where(kept).write.parquet(half.commits_dir)
    want.where(kept).write.partitionBy("session").parquet(half.bars_dir)
    assert same_rows(bar_jobs.ingest_bars(spark, odd, f"{root}/half"), want)
    assert same_rows(half.quarantine(), bar_jobs.empty_bar_files(spark, odd))


def test_a_later_file_leaves_stored_bars_in_place(spark):
    """Made-up files of one session, one at a time: each bar is written once, and a better file replaces its ticker-day."""
    table = BarTable(spark, fresh_root(spark, "in-place"))
    stored = set()
    for k, (path, price) in enumerate([("bars/A/A_20240102.csv", 1.0), ("bars/B/B_20240102.csv", 2.0), ("bars/A/A_20240102.parquet", 3.0)]):
        files = spark.createDataFrame([(path, 1, dt.datetime(2024, 1, 3, k))], BAR_FILES)
        rows = spark.sql(f"SELECT '{path}' AS file_path, '2024-01-02 10:00' AS timestamp, {price}D AS close")
        assert table.upsert(files, rows) and not table.upsert(files, rows)
        kept = set(table.read().inputFiles())
        assert stored < kept
        stored = kept
    assert sorted((r.symbol, r.close) for r in table.read().collect()) == [("A", 3.0), ("B", 2.0)]


def test_merge_into_a_built_table(spark):
    """Made-up files: a build, then a file that isn't chosen, then a better one."""
    table = BarTable(spark, fresh_root(spark, "built"))

    def file(path, price):
        rows = spark.sql(f"SELECT '{path}' AS file_path, '2024-01-02 10:00' AS timestamp, {price}D AS close")
        return spark.createDataFrame([(path, 1, dt.datetime(2024, 1, 3))], BAR_FILES), rows

    def closes():
        return sorted((r.symbol, r.close) for r in table.read().collect())

    (a, a_rows), (b, b_rows) = file("bars/A/A_20240102.parq", 1.0), file("bars/B/B_20240102.parq", 2.0)
    table.build(a_rows.unionByName(b_rows), a.unionByName(b))
    assert table.upsert(*file("bars/A/A_20240102.csv", 9.0)) and closes() == [("A", 1.0), ("B", 2.0)]
    assert table.upsert(*file("bars/A/A_20240102.parquet", 3.0)) and closes() == [("A", 3.0), ("B", 2.0)]
