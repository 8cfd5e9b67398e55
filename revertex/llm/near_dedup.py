"""Near-duplicate documents by BagMinHash, in groups that hold any number of copies.

1. Texts with the same shingles are one text from here on, however many copies.
2. Every text gets a signature (``bagminhash.py``), and each band of it puts the
   text into a bucket.
3. In each bucket, every text is compared with one leader, which differs between
   bands.  A comparison counts the shingles that both texts share.  So a group of
   n near copies takes a number of comparisons that grows with n, not its square.
4. Linked texts form components.  Where a bucket still holds texts of several
   components, those are compared with each other, so no link is missed because
   a leader was unlike both texts.  Only links between components are returned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revertex.llm import bagminhash
from revertex.llm.rows import bounded, carried, texts
from revertex.session import cut_lineage

SIMILARITY = 0.8
#: Texts of a bucket that are compared in one task.
BLOCK = 2048


def told_apart(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``document`` (the columns to keep), ``text``, and ``row``: ``doc_id`` and 128 bits of the text's hash.

    So rows are told apart although an id may be null, repeated, or have several texts.
    """
    row = F.struct(
        F.col("document.doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("low"),
        F.xxhash64(F.lit(1), "text").alias("high"),
    )
    return carried(docs, keep or ["doc_id"]).withColumn("row", row)


def sketch(docs: DataFrame) -> DataFrame:
    """``row``, ``same`` (128-bit digest of all shingles, null without words) and ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 400):
                b = whole.slice(k, 400)
                bags = bagminhash.shingles(texts(b))
                some = [x for x in bags if len(x)]
                bands = iter(bagminhash.band_values(bagminhash.signatures(some)) if some else ())
                same = [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in bags]
                made = pa.array([next(bands) if len(x) else None for x in bags], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([b.column("row"), pa.array(same, pa.binary()), made], names=["row", "same", "bands"])

    return told_apart(docs).select("row", "text").mapInArrow(run, "row struct<doc_id:long,low:long,high:long>, same binary, bands array<long>")


def bags_of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``id`` and ``bag`` (sorted 32-bit shingle hashes) of the documents in ``rows``, which has ``row`` and ``id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = pa.array([x.tobytes() for x in bagminhash.shingles(texts(b))], pa.binary())
            yield pa.RecordBatch.from_arrays([b.column("id"), made], names=["id", "bag"])

    found = told_apart(docs).join(bounded(rows), "row").select("id", "text").mapInArrow(run, "id binary, bag binary")
    return found.groupBy("id").agg(F.min("bag").alias("bag"))  # a repeated row gives its bag again


def similar(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose bags have at least the given weighted Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, y = (b.column(c).to_pylist() for c in ("bag_a", "bag_b"))
            near = [bagminhash.similarity(np.frombuffer(i, np.uint32), np.frombuffer(j, np.uint32)) >= least for i, j in zip(x, y)]
            yield b.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    a, b = (bags.select(F.col("id").alias(k), F.col("bag").alias(f"bag_{k}")) for k in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "bag_a", "bag_b").mapInArrow(run, "a binary, b binary")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it is connected to, for every end of an edge (``a``, ``b``)."""
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        stepped = labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        # The label of the label: chains shorten by half each time.
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        stepped = cut_lineage(stepped.join(jump, "next").select("id", "old", F.least("next", "beyond").alias("component")))
        labels = stepped.select("id", "component")
        if stepped.where("old <> component").isEmpty():
            return labels


def _between_components(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between different components among the texts of one bucket (or of two blocks of a large one)."""
    bags = [bagminhash.occurrences(np.frombuffer(b, np.uint32)) for b in rows["bag"]]
    sizes = np.array([len(b) for b in bags])
    known, place = np.unique(np.concatenate(bags), return_inverse=True)
    first = np.cumsum(sizes) - sizes
    ids, component = rows["id"].to_numpy(), pd.factorize(rows["component"])[0]
    names, count = np.unique(component, return_counts=True)
    found = []
    for k in np.flatnonzero(component != names[count.argmax()]):
        has = np.zeros(len(known), bool)
        has[place[first[k] : first[k] + sizes[k]]] = True
        shared = np.add.reduceat(has[place], first, dtype=np.int64)
        near = np.flatnonzero((shared >= least * (sizes + sizes[k] - shared)) & (component != component[k]))
        for j in near[np.unique(component[near], return_index=True)[1]]:
            found.append((ids[k], ids[j]))
            component = np.where(component == component[j], component[k], component)
    return pd.DataFrame(found, columns=["a", "b"])


def remaining_links(buckets: DataFrame, labels: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Links that comparing with leaders has missed: those between components that share a bucket.

    Buckets of two texts are settled.  A large bucket is cut into blocks, and each
    two blocks meet in a task of their own.
    """
    marked = buckets.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_buckets = marked.groupBy("band", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("n > 2 and low < high")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    rows = (
        marked.join(open_buckets.select("band", "value", blocks.alias("blocks")), ["band", "value"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "component", "band", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    return (
        rows.join(bags, "id")
        .groupBy("band", "value", "i", "j")
        .applyInPandas(lambda g: _between_components(g, least), "a binary, b binary")
    )


def groups(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``row`` as in ``told_apart``, and ``group``, null for a text without words."""
    sketches = cut_lineage(sketch(docs))
    distinct = cut_lineage(
        sketches.where("same is not null").groupBy(F.col("same").alias("id")).agg(F.min("row").alias("row"), F.first("bands").alias("bands"))
    )
    placed = distinct.select("id", F.posexplode("bands").alias("band", "value"))
    leader = F.min(F.struct(F.xxhash64("id", "band"), F.col("id").alias("id")))["id"]
    shared = placed.groupBy("band", "value").agg(leader.alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = cut_lineage(placed.join(shared, ["band", "value"]).select("id", "band", "value", "leader"))
    pairs = cut_lineage(buckets.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct())
    compared = cut_lineage(distinct.select("row", "id").join(buckets.select("id").distinct(), "id", "left_semi"))
    bags = cut_lineage(bags_of(docs, compared))
    links = cut_lineage(similar(pairs, bags, least))
    labels = components(links)
    more = cut_lineage(remaining_links(buckets.select("id", "band", "value"), labels, bags, least))
    if not more.isEmpty():
        labels = components(labels.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    linked = labels.select(F.col("id").alias("same"), "component")
    return sketches.select("row", "same").join(linked, "same", "left").select("row", F.coalesce("component", "same").alias("group"))


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``class_id``, the smallest ``doc_id`` of its group.

    A document belongs to a group if it is at least ``least`` similar to one of
    its members, by shingles of five words and their counts.  A text of one to
    four words equals only texts of the same words.  A null text, or one without
    words, is alone.  Texts are linked, not ids, so an id that repeats with unlike
    texts joins nothing.  A group whose smallest id also leads another group, or
    that has only null ids, is named by a negative number made from its texts.
    Rows with neither id nor words have no class.  An empty table gives an empty one.
    """
    alone = F.col("row.doc_id").cast("string").cast("binary")
    rows = cut_lineage(groups(docs, least).select("row.doc_id", F.coalesce("group", alone).alias("group")))
    made = F.xxhash64("group").bitwiseOR(F.lit(-(1 << 63)))
    classes = (
        rows.where("group is not null")
        .groupBy("group")
        .agg(F.min("doc_id").alias("first"))
        .withColumn("first", F.coalesce("first", made))
        .withColumn("led", F.count(F.lit(1)).over(Window.partitionBy("first")))
    )
    named = classes.select("group", F.when(F.col("led") > 1, made).otherwise(F.col("first")).alias("class_id"))
    return rows.join(named, "group", "left").select("doc_id", "class_id")


def without_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row of each group, with its own columns: that of the smallest ``doc_id``, null last.

    A ``doc_id`` may be null, repeated, or stand for several texts.  Of rows that
    repeat ``doc_id`` and text, one stays.  Rows with a null text, or one without
    words, all stay.
    """
    known = cut_lineage(groups(docs, least).where("group is not null").groupBy("group", "row").agg(F.count(F.lit(1)).alias("n")))
    place = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row", "n")
    kept = cut_lineage(known.groupBy("group").agg(F.min(place).alias("kept")).select("kept.row", "kept.n"))
    # A row that is kept and does not repeat stays where it is; of repeated ones, one is taken.
    gone = cut_lineage(known.select("row").join(kept.where("n = 1"), "row", "left_anti"))
    repeated = cut_lineage(kept.where("n > 1").select("row"))
    rows = told_apart(docs, docs.columns)
    single = rows.join(bounded(gone), "row", "left_anti")
    one = rows.join(bounded(repeated), "row", "left_semi").dropDuplicates(["row"])
    return single.select("document.*").union(one.select("document.*"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
