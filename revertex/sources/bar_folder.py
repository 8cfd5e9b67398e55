"""Bar files of a vendor's folder, of any layout, as rows of one schema.

The folder holds ``bars/<ticker>/<file>``.  Each file is small (one ticker-day),
so Spark deals whole files to the tasks, and a task parses each by its own
schema: files may differ in the order, types and presence of their columns.  All
values leave the parser as text, and Spark casts them to the declared types, so
a bad value costs that value and not its row or file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revertex.sources.tables import MINUTE_BARS

VALUES = [name for name in MINUTE_BARS.fieldNames() if name != "file_path"]
TIMES = ["date", "ms_of_day", "timestamp"]


def _files(spark: SparkSession, folder: str, paths: list[str] | None = None) -> DataFrame:
    """The folder's files, or only those of ``paths``; a file is opened once its ``content`` is read."""
    root = folder.rstrip("/")
    named = [f"{root}/bars"] if paths is None else [f"{root}/" + re.sub(r"([\\\[\]{}*?])", r"\\\1", p) for p in paths]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(named)
    return files.withColumn("path", F.regexp_extract("path", r"bars/[^/]+/[^/]+$", 0))


def list_bar_files(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's listing (``path`` from ``bars/`` on, ``size_bytes``, ``modified_ts``); no file is opened."""
    return _files(spark, folder).select(
        "path", F.col("length").alias("size_bytes"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_ts")
    )


def parse(content: bytes) -> pa.Table | None:
    """A file's known columns as text; None if it is neither Parquet nor CSV with a time column."""
    try:
        if content[:4] == b"PAR1":
            found = parquet.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
        else:
            found = csv.read_csv(
                pa.BufferReader(content),
                csv.ReadOptions(use_threads=False),
                csv.ParseOptions(invalid_row_handler=lambda row: "skip"),
                csv.ConvertOptions(column_types={name: pa.string() for name in VALUES}, strings_can_be_null=True),
            )
        if not set(TIMES) & set(found.column_names):
            return None
        missing = pa.nulls(found.num_rows, pa.string())
        return pa.table({n: found[n].cast(pa.string()) if n in found.column_names else missing for n in VALUES})
    except (pa.ArrowException, OSError, KeyError):  # KeyError: a column name that occurs twice
        return None


def read_bar_rows(spark: SparkSession, folder: str, paths: list[str] | None = None) -> DataFrame:
    """Every row of every readable bar file, or of those in ``paths``, under the schema of ``minute_bars``."""
    if paths is not None and not paths:
        return spark.createDataFrame([], MINUTE_BARS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, content in zip(b.column("path").to_pylist(), b.column("content")):
                rows = parse(content.as_py())
                if rows is not None and rows.num_rows:
                    names = pa.array([path] * rows.num_rows, pa.string())
                    yield from rows.add_column(0, "file_path", names).combine_chunks().to_batches()

    raw = _files(spark, folder, paths).select("path", "content").mapInArrow(
        run, ", ".join(f"{name} string" for name in MINUTE_BARS.fieldNames())
    )
    number = {f.name: F.col(f.name).try_cast("double").try_cast(f.dataType) for f in MINUTE_BARS if f.dataType.typeName() != "string"}
    # A date stored as a number may come with an empty fraction.
    return raw.withColumns(number | {"date": F.regexp_replace("date", r"\.0*$", "")})
