"""Cut a corpus into shards of near equal bytes by a histogram sort.

Documents are ordered by the hash of their text, so equal texts lie together.
The cuts between shards are found without moving a document: every partition
counts the bytes below a set of candidate keys, the counts are added up, and the
candidates close in on each cut until it is as near as the tolerance asks.  Then
the documents are exchanged once.

Copies of a text that weigh more than the tolerance would make the cuts uneven.
There can be only few such groups; they are dealt to the shards first, heaviest
first, and the cuts leave them room.  A group heavier than a whole shard cannot
stay together: its documents are ordered by their own hashes, like single ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revertex.llm.rows import carried
from revertex.session import cut_lineage

#: How far the bytes before a cut may be from their target, as a share of a shard.
TOLERANCE = 0.002
#: Candidate keys between the ends of each open cut, in each pass.
PROBES = 127
#: Stretches of a shard that are numbered independently.
STRETCHES = 256


@dataclass
class ShardPlan:
    """Cuts between the shards, the shards of heavy texts, and the texts whose copies are spread."""

    cuts: list[int]
    heavy: dict[int, int]
    spread: list[int]


def bytes_between(keys: DataFrame, probes: list[int]) -> np.ndarray:
    """Bytes of the rows below the first probe, between each two, and from the last on."""
    edges = np.array(probes, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(edges) + 1, np.int64)
        for b in batches:
            where = np.searchsorted(edges, b.column("key").to_numpy(), "right")
            np.add.at(total, where, b.column("size").to_numpy())
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["place", "size"])

    counts = keys.select("key", "size").mapInArrow(count, "place long, size long")
    total = np.zeros(len(edges) + 1, np.int64)
    for r in counts.groupBy("place").agg(F.sum("size").alias("size")).collect():
        total[r.place] = r["size"]
    return total


def histogram_cuts(keys: DataFrame, targets: list[float], tolerance: float, probes: int = PROBES) -> list[int]:
    """For each target, a key with about so many bytes below it; ``keys`` has ``key`` and ``size``."""
    low = [(-(1 << 63), 0)] * len(targets)
    high = [((1 << 63) - 1, None)] * len(targets)
    cuts: list[int | None] = [None] * len(targets)
    while None in cuts:
        tried = sorted({
            low[j][0] + (high[j][0] - low[j][0]) * i // (probes + 1)
            for j, cut in enumerate(cuts) if cut is None for i in range(1, probes + 1)
        })
        between = bytes_between(keys, tried)
        below = np.cumsum(between)
        for j, target in enumerate(targets):
            if cuts[j] is not None:
                continue
            k = int(np.searchsorted(below[:-1], target))
            if k > 0 and tried[k - 1] > low[j][0]:
                low[j] = (tried[k - 1], int(below[k - 1]))
            if k < len(tried) and tried[k] < high[j][0]:
                high[j] = (tried[k], int(below[k]))
            upper = int(below[-1]) if high[j][1] is None else high[j][1]
            miss, key = min((abs(low[j][1] - target), low[j][0]), (abs(upper - target), high[j][0]))
            if miss <= tolerance or high[j][0] - low[j][0] <= 1:
                cuts[j] = key
    return [int(c) for c in cuts]


def plan_shards(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> ShardPlan:
    """Plan shards for rows of ``group`` (hash of the text), ``own`` (hash of the document) and ``size``."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).where(F.col("size") > tolerance * share)
    load, heavy, spread = [0] * shards, {}, []
    for r in sorted(groups.collect(), key=lambda r: (-r["size"], r.group)):  # at most shards / tolerance groups
        if r["size"] > share:
            spread.append(r.group)
        else:
            heavy[r.group] = load.index(min(load))
            load[heavy[r.group]] += r["size"]
    room = np.maximum(0, share - np.array(load, float))
    plan = ShardPlan([], heavy, spread)
    light = _keyed(rows, plan).where("heavy is null")
    left = total - sum(load)
    targets = np.cumsum(room)[:-1] * (left / room.sum()) if room.sum() else np.zeros(shards - 1)
    plan.cuts = sorted(histogram_cuts(light, targets.tolist(), tolerance * share)) if left else [0] * (shards - 1)
    return plan


def _keyed(rows: DataFrame, plan: ShardPlan) -> DataFrame:
    """Add ``heavy``, the shard of a heavy text's copies, and ``key``, the place of any other row in the order."""
    known = [(g, s) for g, s in plan.heavy.items()] + [(g, -1) for g in plan.spread]
    table = F.broadcast(rows.sparkSession.createDataFrame(known, "group long, dealt int"))
    return (
        rows.join(table, "group", "left")
        .withColumn("heavy", F.when(F.col("dealt") >= 0, F.col("dealt")))
        .withColumn("key", F.when(F.col("dealt") == -1, F.col("own")).otherwise(F.col("group")))
        .drop("dealt")
    )


def place_rows(rows: DataFrame, plan: ShardPlan) -> DataFrame:
    """Add ``shard``, and ``slot``: the row's number within its shard, from 0 without gaps, in random order."""
    cuts = sum([(F.col("key") >= c).cast("int") for c in plan.cuts], F.lit(0))
    placed = (
        _keyed(rows, plan)
        .withColumn("shard", F.coalesce("heavy", cuts))
        .withColumn("stretch", F.shiftrightunsigned("own", 32) % STRETCHES)
    )
    counts = cut_lineage(placed.groupBy("shard", "stretch").agg(F.count(F.lit(1)).alias("n")))
    earlier = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("own", "group"))
    return (
        placed.withColumn("place", place)
        .join(F.broadcast(first), ["shard", "stretch"])  # at most STRETCHES rows for each shard
        .withColumn("slot", F.col("first") + F.col("place") - 1)
        .drop("first", "place", "stretch", "heavy", "key")
    )


def measured(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``document``, ``size`` (UTF-8 bytes and 1), ``text_crc32``, and the hashes that order the documents."""
    text = F.coalesce("text", F.lit(""))
    return carried(docs, keep).select(
        "document",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        F.xxhash64("document.doc_id", text).alias("own"),
    )


def shard_report(docs: DataFrame, shards: int = 16, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per document: its size, its text's checksum, and its shard and slot.

    Shards hold nearly the same number of bytes, and equal texts share a shard
    unless they weigh more than a whole one.  A null text counts as empty.
    Repeated rows each get a slot.  An empty table gives an empty one.
    """
    rows = cut_lineage(measured(docs, ["doc_id"]).select("document.doc_id", "size", "text_crc32", "group", "own"))
    placed = place_rows(rows, plan_shards(rows, shards, tolerance))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, tolerance: float = TOLERANCE) -> None:
    """Write the documents, with their own columns, as one Parquet folder ``shard=N`` for each shard, in slot order."""
    rows = measured(docs)
    plan = plan_shards(cut_lineage(rows.select("size", "group", "own")), shards, tolerance)
    placed = place_rows(rows, plan)
    files = placed.repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions("shard", "slot")
    files.select("document", "slot", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, in 16 shards of near equal bytes."""
    return shard_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
