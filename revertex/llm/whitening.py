"""Whiten embeddings: project them on their leading components, each scaled to variance 1.

Entries are taken in steps of 1/64.  The fit uses each distinct vector once, so a
vector with very many copies weighs no more than any other.

Sums and covariance are added up where the vectors are read; only one number per
pair of dimensions reaches the driver, where ``spectrum.py`` finds the leading
components.  The covariance is centred before multiplying, on exact integers, so an
offset that all entries share costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revertex.llm.rows import column
from revertex.llm.spectrum import EPS, leading_eigenpairs
from revertex.session import cut_lineage

COMPONENTS = 16
#: Steps that an entry of 1 is cut into, and the number added to all entries.
STEPS, OFFSET = 64, 1_000_000
#: Entries beyond this size are set to it, so that sums stay exact.
LARGEST = 2.0**40
#: Vectors that are worked on at once.
BATCH = 4096


def stepped(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``document`` (the input row without its vector) and ``x``: the entries in steps, as packed 64-bit integers.

    Rows with a null vector, an empty one, or a null or non-finite entry are left out.
    """
    c = column(vector)
    whole = c.isNotNull() & (F.size(c) > 0) & F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rest = F.struct(*[column(n).alias(n) for n in embeddings.columns if n != vector])
    rows = embeddings.where(whole).select(rest.alias("document"), c.cast("array<double>").alias("x"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column("x")
            flat = np.clip(np.floor(STEPS * lists.flatten().to_numpy()), -LARGEST, LARGEST).astype(np.int64) + OFFSET
            ends = np.cumsum(lists.value_lengths().to_numpy())
            made = [x.tobytes() for x in np.split(flat, ends[:-1])] if len(b) else []
            yield pa.RecordBatch.from_arrays([b.column("document"), pa.array(made, pa.binary())], names=["document", "x"])

    return rows.mapInArrow(run, rows.withColumn("x", F.lit(b"")).schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for k in range(0, whole.num_rows, BATCH):
            b = whole.slice(k, BATCH)
            yield b, np.frombuffer(b"".join(b.column("x").to_pylist()), np.int64).reshape(b.num_rows, -1)


def summed(fit: DataFrame, value: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``value(x)``, a flat array for each block of vectors, over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _blocks(batches):
            total = value(x) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "total"])

    rows = fit.select("x").mapInArrow(run, f"at long, total {kind}").groupBy("at").agg(F.sum("total").alias("total"))
    return rows.toPandas().sort_values("at")["total"].to_numpy()


@dataclass
class Whitening:
    """Distinct vectors ``n``, their ``sums``, and the components (columns) with their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact."""
        return self.n * (x - OFFSET) - (self.sums - self.n * OFFSET)

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ (self.components / np.sqrt(self.variances))


def fit_whitening(fit: DataFrame, n: int, wanted: int = COMPONENTS) -> Whitening:
    """Fit on the stored table ``fit`` of ``n`` distinct vectors ``x`` of one length."""
    sums = summed(fit, lambda x: x.sum(axis=0), "long")
    d = len(sums)
    start = Whitening(n, sums, np.empty((d, 0)), np.empty(0), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        y = start.centred(x) / n
        return (y.T @ y).ravel()

    covariance = summed(fit, products, "double").reshape(d, d) / n
    covariance = (covariance + covariance.T) / 2
    variances, components = leading_eigenpairs(covariance, wanted)
    real = variances > 64 * EPS * d * max(covariance.trace(), 1 / n)
    return Whitening(n, sums, components[:, real], variances[real], float(covariance.trace()))


def whitened_covariance_error(fit: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    k = len(model.variances)

    def products(x: np.ndarray) -> np.ndarray:
        y = model.project(x)
        return np.concatenate([(y.T @ y).ravel(), y.sum(axis=0)])

    total = summed(fit, products, "double") / model.n
    mean = total[k * k :]
    return float(np.abs(total[: k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())


def whiten(embeddings: DataFrame, vector: str = "embedding", wanted: int = COMPONENTS) -> DataFrame:
    """One row per embedding and component.

    Returns ``document`` (a struct of the other input columns), ``component`` (from 1
    by falling variance), ``n`` (distinct vectors), ``deviation`` (squared distance
    from the mean in steps, times n², exact; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``.

    Rows with a null or empty vector, or a null or non-finite entry, are left out; so
    are those of another length than most distinct vectors have (ties: the longer).
    Components without variance are left out too: a table whose vectors are all equal
    gives no rows, like an empty one.  Repeated rows are whitened alike.
    """
    rows = stepped(embeddings, vector)
    schema = rows.select(
        "document", F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("deviation"),
        F.lit(0.0).alias("whitened"), F.lit(0.0).alias("explained"), F.lit(0.0).alias("identity_error"),
    ).schema
    fit = cut_lineage(rows.select("x").distinct())
    lengths = fit.groupBy(F.octet_length("x").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    model = None
    if lengths:
        size, n = lengths
        fit = fit.where(F.octet_length("x") == size)
        model = fit_whitening(fit, n, wanted)
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    error, k = whitened_covariance_error(fit, model), len(model.variances)
    explained = model.variances / model.total_variance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, x in _blocks(batches):
            far = model.centred(x)
            exact = (far.astype(float) ** 2).sum(axis=1) < 2.0**62
            deviation = pa.array((far**2).sum(axis=1), mask=~exact)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("document").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)), deviation.take(each), pa.array(model.project(x).ravel()),
                    pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error)),
                ],
                names=schema.names,
            )

    return rows.where(F.octet_length("x") == size).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 leading components of all distinct embeddings."""
    made = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return made.select("document.vec_id", *made.columns[1:])
