"""Live coarser bars with late deliveries, against a loop and against the batch result."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from revertex.operators.bar_quality import resample_bars
from revertex.plans.bar_jobs import clean_bars
from revertex.session import checkpoint_root, setting
from revertex.streaming.live_resample import BUCKET_COLUMNS, late_bar_counts, quiet_feed, start_late_bars, start_live_resample


def same(made, want):
    """Equal rows; volumes may be summed in another order."""
    a, b = (df.select(*BUCKET_COLUMNS).withColumn("volume", F.round("volume", 4)) for df in (made, want))
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def run(spark, parts, end):
    """Land each part as a file and run both streams after it; return bars, late bars, and the bars after each run."""
    root, seen = f"{checkpoint_root(spark)}/tests/live-{uuid.uuid4().hex}", []
    for part in [*parts, None]:
        if part is None:
            quiet_feed(spark, f"{root}/in", end)
        else:
            part.coalesce(1).write.mode("append").parquet(f"{root}/in")
        start_live_resample(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt1").awaitTermination()
        start_late_bars(spark, f"{root}/in", f"{root}/late", f"{root}/ckpt2").awaitTermination()
        seen.append(set(map(tuple, spark.read.parquet(f"{root}/out").select(*BUCKET_COLUMNS).collect())))
    return spark.read.parquet(f"{root}/out"), spark.read.parquet(f"{root}/late"), seen


def test_late_bars_are_set_aside_and_published_bars_never_change(spark, odd):
    day = dt.date(2024, 1, 2)
    bars = clean_bars(spark, odd).where(F.col("session") <= F.lit("2024-01-09").cast("date")).cache()
    # Made-up arrivals: most after the close; some bars a day later, some of these by a second too late.
    end = F.timestamp_add("MINUTE", F.lit(5) + F.floor(F.col("ms_of_day") / 300_000) * 5, F.col("session").cast("timestamp_ntz"))
    extra = F.when(F.col("bar_idx") % 7 == 3, 86_400).when(F.col("bar_idx") % 11 == 5, 86_401)
    evening = F.timestamp_add("HOUR", F.lit(18), F.col("session").cast("timestamp_ntz"))
    fed = bars.withColumn("arrived", F.coalesce(F.timestamp_add("SECOND", extra, end), evening)).cache()
    stops = [day + dt.timedelta(days=k) for k in (0, 2, 3, 30)]
    parts = [fed.where((F.to_date("arrived") >= F.lit(a)) & (F.to_date("arrived") < F.lit(b))) for a, b in zip(stops, stops[1:])]
    made, late, seen = run(spark, parts, dt.datetime(2024, 2, 20))
    in_time = fed.where(extra.isNull() | (extra == 86_400))
    assert same(made, resample_bars(in_time))
    assert all(a <= b for a, b in zip(seen, seen[1:])) and seen[1] and len(seen[-2]) < len(seen[-1])
    assert late_bar_counts(late).agg(F.sum("n_late")).first()[0] == fed.where(extra == 86_401).count() > 0


def test_equals_batch_when_nothing_is_late(spark, odd):
    bars = clean_bars(spark, odd).where(F.col("session") <= F.lit("2024-01-05").cast("date"))
    made, late, _ = run(spark, [bars.withColumn("arrived", F.col("ts"))], dt.datetime(2024, 2, 20))
    assert same(made, resample_bars(bars)) and late.isEmpty()


def test_a_new_stream_keeps_one_state_partition_per_core(spark, odd, tmp_path):
    clean_bars(spark, odd).limit(50).withColumn("arrived", F.col("ts")).write.parquet(f"{tmp_path}/in")
    with setting(spark, "spark.sql.shuffle.partitions", "23"):
        start_live_resample(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "23"
    parts = [p for p in (tmp_path / "ckpt/state/0").iterdir() if p.name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism
