"""Mix the sources of a corpus to target weights by Pareto order sampling.

Every source gets a target number of words.  Within a source, short documents are
repeated more than long ones: a document of twice the length is expected
``DAMPING`` fewer times, up to a bound.  Its expected copies come in two parts.
The whole ones are certain.  The fraction is its inclusion probability in a sample
without replacement: it draws random odds u / (1 - u), which are divided by the
odds of its inclusion, and the documents of the lowest quotients are taken until
the words suffice (Rosen's Pareto order sampling, with a sample of fixed size in
words).  So documents of unequal probabilities are ranked together.

A few long documents could miss a target by far, so documents are sampled in
bands of their size: first the long ones, whose miss the next band makes up for.
Each band is cut between cells of quotients, from the words in each cell alone.
Near the cut a cell holds about a thousandth of the sample at most, so no row is
ever sorted and no task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revertex.llm.rows import bounded, column, repeat_rows
from revertex.session import cut_lineage

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix, as a share of all words.
SHARE = 1.5
#: A source, and each document, gives at most so many times its size.
MOST = 2
#: Each doubling of a document's length divides its expected copies by 2 to this power.
DAMPING = 0.25
#: A document is long if it holds more than this part of what its source samples, and middling above the second part.
BANDS = (1 / 64, 1 / 4096)
#: Cells of the quotients in each band.
CELLS = 4096
#: Rows that agree in these columns are one document, which counts ``n`` times.
UNIT = ["key", "doc_id", "digest", "size"]


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the control characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def fill(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``amount``: the group's ``budget`` shared by ``weight``, with no row above its ``bound``.

    What a row cannot take goes to the others by weight.  With the rows ordered by
    the level at which they fill up (ties by ``place``), those before the first
    that stays below its bound are full, and one division gives the level of the rest.
    """
    group = Window.partitionBy(*by)
    up, rest = group.orderBy("fills_at", "place"), group.orderBy(F.desc("fills_at"), F.desc("place"))
    before = F.sum("bound").over(up.rowsBetween(Window.unboundedPreceding, -1))
    others = F.sum("weight").over(rest.rowsBetween(Window.unboundedPreceding, 0))
    first_open = F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "place", "level"))).over(group)
    full = F.col("fills_at") <= F.coalesce("open_level", "fills_at")
    return (
        rows.withColumn("fills_at", F.col("bound") / F.col("weight"))
        .withColumn("level", (F.col("budget") - F.coalesce(before, F.lit(0.0))) / others)
        .withColumn("open_level", first_open["level"])
        .withColumn("amount", F.when(full, F.col("bound")).otherwise(F.col("weight") * F.col("open_level")))
        .drop("fills_at", "level", "open_level")
    )


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from a table of one row per source.

    Sources take the weights in the order of their names' code points, null
    last.  What a source cannot take, because it would exceed ``most`` times its
    size, goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").cast("binary").asc_nulls_last()))
    ranked = sizes.select(
        "source",
        "source_size",
        (F.col("source_size") * F.lit(float(most))).alias("bound"),
        (F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))).alias("budget"),
        place.alias("place"),
    )
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    return fill(ranked.withColumn("weight", weight)).select("source", "source_size", F.col("amount").alias("target"))


def length_class(size: Column) -> Column:
    """Binary digits of a size; null for documents without words."""
    return F.when(size > 0, F.length(F.bin(size)))


def expected_copies(units: DataFrame) -> DataFrame:
    """Per source (``key``): ``source_size``, ``target`` and ``expected``, the copies of a document by its length class."""
    words = F.sum(F.col("size") * F.col("n")).alias("words")
    classes = cut_lineage(units.groupBy("key", length_class(F.col("size")).alias("class")).agg(words))
    sizes = classes.groupBy("key").agg(F.sum("words").alias("source_size")).select("key.source", "source_size")
    targets = cut_lineage(source_targets(sizes).select(F.struct("source").alias("key"), "source_size", "target"))
    shared = fill(
        classes.where("class is not null").join(targets, "key").select(
            "key",
            "words",
            F.col("class").alias("place"),
            F.col("target").alias("budget"),
            (F.col("words") * F.lit(float(MOST))).alias("bound"),
            (F.col("words") * F.pow(F.lit(2.0), F.col("class") * F.lit(-DAMPING))).alias("weight"),
        ),
        ["key"],
    )
    copies = F.least(F.col("amount") / F.col("words"), F.lit(float(MOST)))
    shared = shared.withColumn("copies", copies).groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "copies"))).alias("expected"),  # at most 63 classes
        F.sum((F.col("copies") - F.floor("copies")) * F.col("words")).alias("pool"),
    )
    return cut_lineage(targets.join(shared, "key", "left"))


def _draws(units: DataFrame, seed: int) -> DataFrame:
    """Add ``whole``, the certain copies, ``chance``, the inclusion probability of one more, and its ``band`` and ``cell``.

    The cell comes from the Pareto quotient q of the random and the inclusion odds, as q / (1 + q).
    """
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "digest"), 12) + 0.5) / F.lit(float(1 << 52))
    quotient = (drawn / (1 - drawn)) / (F.col("chance") / (1 - F.col("chance")))
    wordless = F.floor(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))).cast("double")
    copies = F.coalesce(F.try_element_at("expected", length_class(F.col("size"))), wordless) * F.col("n")
    band = F.when(F.col("size") > F.col("pool") * BANDS[0], 0).when(F.col("size") > F.col("pool") * BANDS[1], 1).otherwise(2)
    return (
        units.withColumn("copies", copies)
        .withColumn("whole", F.floor("copies"))
        .withColumn("chance", F.col("copies") - F.col("whole"))
        .withColumn("band", band)
        .withColumn("cell", F.when(F.col("chance") > 0, F.floor(quotient / (1 + quotient) * CELLS)))
        .drop("copies")
    )


def sampling_plan(units: DataFrame, seed: int = 0) -> DataFrame:
    """``expected_copies`` of each source, with the first cell not taken in each band, ``cut0`` to ``cut2``.

    ``units`` has the columns ``UNIT`` and ``n``; ``key`` is a struct of the source, so that null is a source too.
    """
    plan = expected_copies(units)
    due = F.sum(F.col("size") * F.col("chance")).alias("due")
    drawn = _draws(units.join(plan, "key"), seed).where("chance > 0")
    cells = cut_lineage(drawn.groupBy("key", "band", "cell").agg(F.sum("size").alias("words"), due))
    plan = plan.withColumn("missed", F.lit(0.0))
    for band in range(len(BANDS) + 1):
        source = Window.partitionBy("key")
        taken = F.sum("words").over(source.orderBy("cell")) - F.col("words") / 2 <= F.col("want")
        reached = (
            cells.where(F.col("band") == band)
            .join(plan.select("key", "missed"), "key")
            .withColumn("want", F.sum("due").over(source) + F.col("missed"))
            .withColumn("taken", taken)
            .groupBy("key")
            .agg(
                F.max(F.when(F.col("taken"), F.col("cell") + 1)).alias(f"cut{band}"),
                (F.max("want") - F.coalesce(F.sum(F.when(F.col("taken"), F.col("words"))), F.lit(0))).alias("left"),
            )
        )
        plan = cut_lineage(plan.join(reached, "key", "left").withColumn("missed", F.coalesce("left", "missed")).drop("left"))
    return plan.drop("missed")


def with_copies(units: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies``, how often the mix takes each unit, and the columns of its source's plan."""
    cut = F.element_at(F.array("cut0", "cut1", "cut2"), F.col("band") + 1)
    sampled = F.coalesce(F.col("cell") < cut, F.lit(False)).cast("long")
    return _draws(units.join(plan, "key"), seed).withColumn("copies", F.col("whole") + sampled)


def _unit_columns() -> list[Column]:
    return [
        F.struct(F.col("source").alias("source")).alias("key"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
        word_count(F.col("text")).alias("size"),
    ]


def _units(docs: DataFrame) -> DataFrame:
    return cut_lineage(docs.select(*_unit_columns()).groupBy(*UNIT).agg(F.count(F.lit(1)).alias("n")))


def mix_report(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: its words, its source's words and target, and the words the mix takes of it.

    A null source is a source, a null text has no words.  Documents without words
    get only certain copies, as many whole times as the target holds their source.
    Rows that repeat source, ``doc_id`` and text share their copies evenly.  An
    empty table gives an empty one.
    """
    units = _units(docs)
    rows = repeat_rows(with_copies(units, sampling_plan(units, seed), seed), "n", "place")
    own = F.floor(F.col("copies") / F.col("n")) + (F.col("place") <= F.col("copies") % F.col("n")).cast("long")
    return rows.withColumn("copies", own).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns.

    The plan is a small table, so the documents are read once more and repeated
    where they are, without a shuffle.  Of rows that repeat source, ``doc_id`` and
    text, one row's columns stand for all of them, as often as they are taken together.
    """
    units = _units(docs)
    plan = sampling_plan(units, seed)
    row = F.struct(*UNIT).alias("row")
    repeated = cut_lineage(units.where("n > 1").select(row, "n"))
    sized = docs.select(F.struct(*[column(c).alias(c) for c in docs.columns]).alias("document"), *_unit_columns()).select("*", row)
    single = sized.join(bounded(repeated), "row", "left_anti").withColumn("n", F.lit(1).cast("long"))
    one = sized.join(bounded(repeated), "row").dropDuplicates(["row"])
    taken = with_copies(single.unionByName(one).drop("row"), plan, seed)
    return repeat_rows(taken, "copies", "place").select("document.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the mix of all sources."""
    return mix_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
