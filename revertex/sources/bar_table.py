"""The clean bars table on shared storage, kept current as bar files arrive.

Layout under ``root``::

    bars/session=<yyyy-MM-dd>/   the clean bars of a build, partitioned by session
    merged/commit_id=.../session=.../   the bars that each later commit brought
    files/                       ledger: every bar file applied, with its commit id
    commits/                     per commit and session: rows written, files covered
    quarantine/                  chosen files that gave a build no usable row

``build`` writes the whole table in session batches and resumes after a stop:
sessions already recorded in ``commits/`` are not written again, and a batch
that stopped midway is rewritten whole, because a session partition is only
replaced when the job writing it commits (dynamic partition overwrite).

``upsert`` applies a batch of newly delivered files.  A ticker-day whose chosen
file is among them gets that file's bars, beside the older ones: no stored bar is
written again.  ``read`` takes each ticker-day whole from the commit of its chosen
file, so its rows always come from one file.  The ledger entry is written last
and makes a commit count.  Bars of a batch that stopped before it are never read,
and a batch whose files are all in the ledger changes nothing, so re-running a
batch neither loses nor doubles rows.

Scale notes.  The only values that reach the driver are session dates, which
the calendar bounds.  A batch reads its own files' rows and the listing of the
files seen so far, and writes only the bars that it brings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from revertex.session import cut_lineage
from revertex.sources.bar_files import path_session, path_symbol, select_bar_files
from revertex.sources.bars import BAR_COLUMNS, empty_bar_files, ingest_bars
from revertex.sources.tables import BAR_FILES, MINUTE_BARS

_COMMITS = T.StructType([
    T.StructField("commit_id", T.StringType()),
    T.StructField("session", T.DateType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_files", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])
_BARS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("bar_idx", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume")],
    T.StructField("ms_of_day", T.LongType()), T.StructField("session", T.DateType()),
])

_MERGED = T.StructType([*_BARS, T.StructField("commit_id", T.StringType())])
_MERGE = "merge-"

_QUARANTINE = "path string, symbol string, session date, n_rows bigint, reason string"


# One row per bar row of a delivered file, with the file's listing entry beside it.
DELIVERY = T.StructType([*BAR_FILES, *MINUTE_BARS])


def deliveries(minute_bars: DataFrame, files: DataFrame) -> DataFrame:
    """Every file of ``files`` with its bar rows; a file without rows keeps one, with a NULL ``file_path``.

    A path listed more than once counts at its first delivery.  Columns of ``files``
    beyond the listing's, such as a batch number, are kept.
    """
    rest = [c for c in files.columns if c != "path"]
    first = F.min_by(F.struct(*rest), F.struct("modified_ts", *rest)).alias("_f")
    listed = files.groupBy("path").agg(first).select("path", "_f.*")
    return listed.join(minute_bars, F.col("path") == F.col("file_path"), "left")


class BarTable:
    """A bars table under ``root`` (shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bars_dir = f"{self.root}/bars"
        self.merged_dir = f"{self.root}/merged"
        self.files_dir = f"{self.root}/files"
        self.commits_dir = f"{self.root}/commits"
        self.quarantine_dir = f"{self.root}/quarantine"

    # ------------------------------------------------------------ reading

    def _read(self, path: str, schema: T.StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        return self._read(self.commits_dir, _COMMITS)

    def ledger(self) -> DataFrame:
        """Every file applied so far, with the commit that applied it."""
        schema = T.StructType(BAR_FILES.fields + [T.StructField("commit_id", T.StringType())])
        return self._read(self.files_dir, schema)

    def _emptied_sessions(self) -> list:
        builds = self.commits().where(~F.col("commit_id").startswith(_MERGE))
        latest = builds.groupBy("session").agg(F.max_by("n_rows", "committed_at").alias("n"))
        return [r["session"] for r in latest.where(F.col("n") == 0).select("session").collect()]

    def read(self) -> DataFrame:
        """The current bars, in the column order of the clean bar table."""
        bars = self._read(self.bars_dir, _BARS)
        emptied = self._emptied_sessions()
        if emptied:
            bars = bars.where(~F.col("session").isin(emptied))
        ledger = self.ledger()
        merges = ledger.where(F.col("commit_id").startswith(_MERGE))
        if merges.isEmpty():
            return bars.select(*BAR_COLUMNS)
        chosen = select_bar_files(ledger).select("path", F.lit(True).alias("_chosen"))
        ticker_days = (
            merges.select("path", path_symbol("path").alias("symbol"), path_session("path").alias("session"), "commit_id")
            .join(chosen, "path", "left")
            .groupBy("symbol", "session", "commit_id").agg(F.count("_chosen").alias("_chosen"))
        )
        # Few ticker-days are ever replaced, so the bars meet a short list.
        replaced = ticker_days.where("_chosen = 0").select("symbol", "session", "commit_id")
        merged = (
            self._read(self.merged_dir, _MERGED)
            .join(F.broadcast(merges.select("commit_id").distinct()), "commit_id", "left_semi")
            .join(replaced, ["symbol", "session", "commit_id"], "left_anti")
        )
        built = bars.join(ticker_days.where("_chosen > 0").select("symbol", "session"), ["symbol", "session"], "left_anti")
        return built.select(*BAR_COLUMNS).unionByName(merged.select(*BAR_COLUMNS))

    # ------------------------------------------------------------ writing

    def _write_sessions(self, bars: DataFrame) -> None:
        (
            bars.select(*[c for c in BAR_COLUMNS if c != "session"], "session")
            .hint("rebalance", F.col("session"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("session").parquet(self.bars_dir)
        )

    def _record(self, commit_id: str, per_session: DataFrame, files: DataFrame | None) -> None:
        now = F.current_timestamp()
        per_session.select(F.lit(commit_id).alias("commit_id"), "session", "n_rows", "n_files",
                           now.alias("committed_at")).write.mode("append").parquet(self.commits_dir)
        if files is not None:
            files.select(*BAR_FILES.fieldNames(), F.lit(commit_id).alias("commit_id")) \
                .write.mode("append").parquet(self.files_dir)

    def build(self, minute_bars: DataFrame, bar_files: DataFrame, sessions_per_job: int = 20) -> None:
        """Write the whole table from the raw tables, skipping sessions already committed.

        Sessions are written ``sessions_per_job`` at a time; each batch is one
        job that replaces its session partitions and then records them.
        """
        chosen = select_bar_files(bar_files)
        done = self.commits().select("session").distinct()
        todo = sorted(r["session"] for r in chosen.select("session").distinct()
                      .join(done, "session", "left_anti").collect())
        if todo:  # first, so that a stopped build has its list too
            empty_bar_files(minute_bars, bar_files).write.mode("append").parquet(self.quarantine_dir)
        for i in range(0, len(todo), sessions_per_job):
            batch = todo[i:i + sessions_per_job]
            in_batch = F.col("session").isin(batch)
            files = bar_files.join(chosen.where(in_batch).select("path"), "path", "left_semi")
            self._write_sessions(ingest_bars(minute_bars, files))
            written = self._read(self.bars_dir, _BARS).where(in_batch)
            counts = (
                chosen.where(in_batch).groupBy("session").agg(F.count(F.lit(1)).alias("n_files"))
                .join(written.groupBy("session").agg(F.count(F.lit(1)).alias("n_rows")), "session", "left")
                .select("session", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                        F.col("n_files").cast("bigint"))
            )
            self._record(f"build-{uuid.uuid4().hex[:12]}", counts, None)
        self.ledger_from_build(bar_files)

    def ledger_from_build(self, bar_files: DataFrame) -> None:
        """Record the listing a full build read, so later upserts compare against it."""
        new = bar_files.join(self.ledger().select("path"), "path", "left_anti")
        new.select(*BAR_FILES.fieldNames(), F.lit("build").alias("commit_id")) \
            .write.mode("append").parquet(self.files_dir)

    def quarantine(self) -> DataFrame:
        """Chosen files that gave a build no usable row: their ticker-days count as missing."""
        return self._read(self.quarantine_dir, _QUARANTINE).distinct()  # a build that resumed has listed them twice

    def apply(self, delivered: DataFrame) -> bool:
        """``upsert`` the files of ``delivered``, rows of the ``DELIVERY`` schema."""
        rows = delivered.where(F.col("file_path").isNotNull()).select(*MINUTE_BARS.fieldNames())
        return self.upsert(delivered.select(*BAR_FILES.fieldNames()).distinct(), rows)

    def upsert(self, batch_files: DataFrame, batch_rows: DataFrame) -> bool:
        """Apply a batch of delivered files; ``batch_rows`` holds their bar rows.

        Returns False when every file of the batch was applied before (a no-op).
        """
        ledger = self.ledger().select(*BAR_FILES.fieldNames())
        new_files = (
            batch_files.select(*BAR_FILES.fieldNames()).dropDuplicates(["path"])
            .join(ledger.select("path"), "path", "left_anti")
        )
        # Files only join the choice, so a ticker-day changes when its chosen file is new.
        chosen = select_bar_files(ledger.unionByName(new_files)).select("path", F.lit(True).alias("_chosen"))
        # Cut from the ledger it was compared against: the ledger grows during this call.
        new_files = cut_lineage(new_files.join(chosen, "path", "left"))
        if new_files.isEmpty():
            return False
        changed = new_files.where("_chosen").drop("_chosen")
        commit_id = f"{_MERGE}{uuid.uuid4().hex[:12]}"
        (
            ingest_bars(batch_rows, changed).withColumn("commit_id", F.lit(commit_id))
            .hint("rebalance", F.col("session"))
            .write.mode("append").partitionBy("commit_id", "session").parquet(self.merged_dir)
        )
        written = self._read(f"{self.merged_dir}/commit_id={commit_id}", _BARS)
        per_session = (
            changed.groupBy(path_session("path").alias("session")).agg(F.count(F.lit(1)).alias("n_files"))
            .join(written.groupBy("session").agg(F.count(F.lit(1)).alias("n_rows")), "session", "left")
            .select("session", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "n_files")
        )
        self._record(commit_id, per_session, new_files)
        return True
