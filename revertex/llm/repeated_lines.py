"""Remove lines that many documents share, such as menus, notices and footers.

1. Every document gives the digests of its distinct lines.  One aggregation
   counts the documents of each digest and finds the largest ``doc_id`` holding
   it; a very common line is summed up where it is read, so no task sees all of
   its documents.
2. The digests found in enough documents are cut into shards.  Each shard gets a
   minimal perfect hash (``line_index.py``), which indexes three flat arrays:
   fingerprint, number of documents, and the document that keeps the line.
3. The documents are read once more, and their lines probe the arrays.  Lines
   are never joined, and texts are never shuffled.

Rarer lines are never dropped, so leaving them out of the arrays loses nothing.
The arrays are sent to the tasks in blocks of at most ``SHARDS_SENT`` shards, about
80 MB; documents probe one block after the other, in the same stage.

A line's key is the line without white space (space, and the control characters
tab to carriage return) at its ends, and with A-Z in lower case.  Keys are
compared by digests of 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revertex.llm.line_index import PerfectHash
from revertex.llm.rows import carried, column
from revertex.session import cut_lineage

#: Code points of the shortest key that can be dropped.
SHORTEST = 20
#: A key found in so many documents is dropped from all but one.
DOCUMENTS = 3
#: Keys of a shard, about.
SHARD_KEYS = 250_000
#: Shards sent to the tasks at once.
SHARDS_SENT = 16
#: Stands for a missing ``doc_id``; every id is larger.
NO_ID = -(2**63)
#: Rows of an Arrow batch that are worked on at once.
STEP = 500
#: What is known of a document between two blocks of shards.
STATE = {"text": pa.string(), "own_id": pa.int64(), "n_lines": pa.int64(), "n_dropped": pa.int64(), "most_shared": pa.int64()}


def line_digests(lines: list[bytes], shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the lines whose key is long enough, and the digests of these keys, in two columns."""
    at, made = [], []
    for k, line in enumerate(lines):
        key = line.strip().lower()  # of bytes: ASCII white space and A-Z only
        if len(key) >= shortest and (key.isascii() or len(key.decode()) >= shortest):
            at.append(k)
            made.append(xxhash.xxh3_128_digest(key))
    return np.array(at, np.int64), np.frombuffer(b"".join(made), np.uint64).reshape(-1, 2)


def repeated_lines(docs: DataFrame, shortest: int = SHORTEST, documents: int = DOCUMENTS) -> DataFrame:
    """Digest halves ``a`` and ``b``, ``n`` and ``keeper`` of every key in at least ``documents`` documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k in range(0, b.num_rows, STEP):
                some, owners, made = b.slice(k, STEP), [], []
                for doc_id, text in zip(some.column("doc_id").to_pylist(), some.column("text").cast(pa.binary()).to_pylist()):
                    own = np.unique(line_digests((text or b"").split(b"\n"), shortest)[1], axis=0)
                    owners += [doc_id] * len(own)
                    made.append(own)
                halves = np.concatenate(made).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(owners, pa.int64())], names=["a", "b", "doc_id"]
                )

    rows = docs.select(column("doc_id").cast("long").alias("doc_id"), column("text").cast("string").alias("text"))
    return (
        rows.mapInArrow(run, "a long, b long, doc_id long")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= documents)
    )


def _shard(rows: pa.Table) -> pa.Table:
    """The perfect hash of a shard's keys and the arrays that it indexes, as one row."""
    a, b = (rows.column(c).to_numpy().view(np.uint64) for c in "ab")
    index = PerfectHash.build(a, b)
    order = np.argsort(index.numbers(a, b))
    flat = {
        "sizes": index.sizes,
        "bits": index.bits,
        "fingerprints": b[order],
        "counts": np.minimum(rows.column("n").to_numpy(), 2**32 - 1).astype(np.uint32)[order],
        "keepers": rows.column("keeper").fill_null(NO_ID).to_numpy()[order],
    }
    return pa.table({"shard": rows.column("shard").slice(0, 1)} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in flat.items()})


def line_shards(keys: DataFrame, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """One row for each shard of the stored table ``keys``: its perfect hash and arrays, and the number of shards."""
    shards = -(-keys.count() // shard_keys) or 1
    placed = keys.withColumn("shard", F.pmod("a", F.lit(shards)).cast("int"))
    arrays = "shard int, sizes binary, bits binary, fingerprints binary, counts binary, keepers binary"
    return placed.groupBy("shard").applyInArrow(_shard, arrays).withColumn("shards", F.lit(shards))


class LineShards:
    """Some shards of an index, ready to be probed."""

    def __init__(self, rows: list):
        self.shards = rows[0].shards if rows else 1
        self.own = {
            r.shard: (
                PerfectHash(np.frombuffer(r.sizes, np.int64), np.frombuffer(r.bits, np.uint64)),
                np.frombuffer(r.fingerprints, np.uint64), np.frombuffer(r.counts, np.uint32), np.frombuffer(r.keepers, np.int64),
            )
            for r in rows
        }

    def probe(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each digest its number of documents (0 if it is not indexed here) and its keeper."""
        n, keeper = np.zeros(len(digests), np.int64), np.full(len(digests), NO_ID)
        shard = digests[:, 0].view(np.int64) % self.shards if len(digests) else n
        for k in np.intersect1d(shard, list(self.own)).tolist():
            index, fingerprints, counts, keepers = self.own[k]
            at = np.flatnonzero(shard == k)
            number = index.numbers(digests[at, 0], digests[at, 1])
            own = (number >= 0) & (fingerprints[number] == digests[at, 1])
            n[at[own]], keeper[at[own]] = counts[number[own]], keepers[number[own]]
        return n, keeper


def _without_shared_lines(batch: pa.RecordBatch, index: LineShards, shortest: int) -> pa.RecordBatch:
    """The batch after its lines have probed one block of shards."""
    rows = batch.drop_columns(["document"]).to_pylist()
    for r in rows:
        r["lines"] = [] if r["n_lines"] and r["n_dropped"] == r["n_lines"] else (r["text"] or "").encode().split(b"\n")
        r["at"], r["digests"] = line_digests(r["lines"], shortest)
        r["n_lines"] = r["n_lines"] or len(r["lines"])
    n, keeper = index.probe(np.concatenate([r["digests"] for r in rows]))
    start = 0
    for r in rows:
        stop = start + len(r["at"])
        gone = (n[start:stop] > 0) & (keeper[start:stop] != r["own_id"])
        if gone.any():
            dropped = set(r["at"][gone].tolist())
            r["text"] = b"\n".join(x for k, x in enumerate(r["lines"]) if k not in dropped).decode()
            r["n_dropped"] += len(dropped)
            r["most_shared"] = max(r["most_shared"], int(n[start:stop][gone].max()))
        start = stop
    made = pa.RecordBatch.from_pylist([{k: r[k] for k in STATE} for r in rows], schema=pa.schema(STATE))
    return pa.RecordBatch.from_arrays([batch.column("document"), *made.columns], names=["document", *STATE])


def mark_repeated_lines(
    docs: DataFrame,
    shortest: int = SHORTEST,
    documents: int = DOCUMENTS,
    shard_keys: int = SHARD_KEYS,
    shards_sent: int = SHARDS_SENT,
) -> DataFrame:
    """Drop the shared lines of every document.

    Returns ``document`` (a struct of the input's columns), ``text`` (the lines
    that stay, joined by line feeds), ``n_lines``, ``n_dropped``, and ``most_shared``,
    the number of documents of the dropped line that most of them share.

    A line stays in the largest ``doc_id`` that holds it, also if it repeats there.
    Every row counts as a document, and rows that repeat this ``doc_id`` all keep
    the line.  A row without ``doc_id`` keeps it only if no other row with the line
    has one.  A null or empty text is one empty line and stays as it is; an empty
    table gives an empty one.
    """
    stored = cut_lineage(line_shards(cut_lineage(repeated_lines(docs, shortest, documents)), shard_keys))
    shards = sorted(r.shard for r in stored.select("shard").collect())
    zero = F.lit(0).cast("long")
    own_id = F.coalesce(column("document")["doc_id"].cast("long"), F.lit(NO_ID))
    state = carried(docs).select(
        "document", "text", own_id.alias("own_id"), zero.alias("n_lines"), zero.alias("n_dropped"), zero.alias("most_shared")
    )
    schema = state.schema
    for k in range(0, len(shards) or 1, shards_sent):
        part = stored.where(F.col("shard").isin(shards[k : k + shards_sent])).collect()
        sent = docs.sparkSession.sparkContext.broadcast(LineShards(part))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for k in range(0, whole.num_rows, STEP):
                    yield _without_shared_lines(whole.slice(k, STEP), sent.value, shortest)

        state = state.mapInArrow(run, schema)
    return state.drop("own_id")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with their own columns, and in ``text`` only the lines that stay."""
    marked = mark_repeated_lines(docs)
    return marked.select(*[(F.col("text") if n == "text" else column("document")[n]).alias(n) for n in docs.columns])


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has, how many it loses, and the digest of what stays."""
    return mark_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
        "most_shared",
    )
