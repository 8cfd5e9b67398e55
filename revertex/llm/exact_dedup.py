"""Exact deduplication that treats very frequent texts apart.

Texts are compared by their SHA-256 digest.  A Misra-Gries summary (the frequent
items sketch behind ``approx_top_k``) names the digests that may be frequent;
an exact count settles, for each of them, how many copies there are and which
one stays.  Those few winners are broadcast, so the copies of a frequent text
are decided where they are read and never meet in one task.  All other digests
go through an ordinary shuffle, where no group is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revertex.llm.rows import carried, repeat_rows
from revertex.session import cut_lineage

#: Digests that the summary names at most; also the bound of the broadcast table.
FREQUENT = 2_000
#: Counters of the summary: a digest with more than this share of the rows is always named.
COUNTERS = 16_384


def frequent_digests(digests: DataFrame, frequent: int = FREQUENT, counters: int = COUNTERS) -> DataFrame:
    """The digests that a Misra-Gries summary of all rows names as frequent, at most ``frequent``."""
    top = F.expr(f"approx_top_k(hex(digest), {int(frequent)}, {int(counters)})")
    named = digests.agg(top.alias("top")).select(F.inline("top"))
    return named.where("count > 1").select(F.unhex("item").alias("digest"))


def _digested(docs: DataFrame) -> DataFrame:
    """``document`` with all columns, ``doc_id`` and the text's ``digest``; a null text counts as empty."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return carried(docs).select("document", F.col("document.doc_id").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def frequent_winners(digests: DataFrame, frequent: int = FREQUENT, counters: int = COUNTERS) -> DataFrame:
    """``digest``, ``keep_id``, ``group_size`` and ``n_kept`` (rows that have that id) of the frequent texts."""
    named = cut_lineage(frequent_digests(digests, frequent, counters))
    found = cut_lineage(
        digests.join(F.broadcast(named), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    best = digests.join(F.broadcast(found), "digest").where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return cut_lineage(found.join(best.groupBy("digest").agg(F.count(F.lit(1)).alias("n_kept")), "digest"))


def mark_copies(docs: DataFrame, frequent: int = FREQUENT, counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    The copy with the largest ``doc_id`` stays.  A null text counts as empty, so
    nulls and empty texts are copies of each other.  Rows that repeat a
    ``doc_id`` and its text count each, and one of them stays; a null ``doc_id``
    stays only where no copy has an id.  An empty table gives an empty one.
    """
    digests = cut_lineage(_digested(docs).select("doc_id", "digest"))
    winners = frequent_winners(digests, frequent, counters)
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    best = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    common = digests.join(F.broadcast(winners), "digest").where(~best).select(*columns, F.lit(False).alias("kept"))
    # The rows that have a winner's id are alike, so they are made from their number.
    chosen = repeat_rows(winners.withColumn("doc_id", F.col("keep_id")), "n_kept", "place").select(*columns, (F.col("place") == 1).alias("kept"))
    group = Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    others = digests.join(F.broadcast(winners), "digest", "left_anti").select(
        "doc_id",
        "digest",
        F.first("doc_id").over(whole).alias("keep_id"),
        F.count(F.lit(1)).over(whole).alias("group_size"),
        (F.row_number().over(group) == 1).alias("kept"),
    )
    return common.unionAll(chosen).unionAll(others)


def without_copies(docs: DataFrame, frequent: int = FREQUENT, counters: int = COUNTERS) -> DataFrame:
    """The row that stays of each text, with its own columns, by the rules of ``mark_copies``.

    The copies of frequent texts go where they are read; the other documents are shuffled once.
    """
    rows = _digested(docs)
    winners = frequent_winners(cut_lineage(rows.select("doc_id", "digest")), frequent, counters)
    left = rows.join(F.broadcast(winners), "digest", "left").where(
        F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
    best = F.max_by("document", F.struct(F.col("doc_id").isNotNull(), F.col("doc_id"))).alias("document")
    return left.groupBy("digest").agg(best).select("document.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, its number of copies and its text's digest."""
    marked = mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
