"""Benchmark decontamination: find passages of test items inside documents.

A test item is cut into windows of ten consecutive words (a shorter item is one
window), and the windows are searched in every document at once with the
multi-pattern search of Wu and Manber, whose alphabet here is words:

* a shift table, indexed by a block of two words, tells how far a search
  position may move without passing over an occurrence;
* where the shift is zero, the hash of that block selects the few windows that
  end with it;
* a direct comparison of the words confirms an occurrence.

Many positions, spread over the texts of a batch, move together, so the search
runs in numpy.  The windows travel to the tasks in blocks of bounded size; a
benchmark of several blocks is searched block after block, in the same stage.
No document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revertex.llm.rows import carried, texts, words

WINDOW = 10
#: UTF-8 bytes of test items whose windows are sent to the tasks at once.
BLOCK_BYTES = 16_000_000
#: Words between the starting points of search positions.
STRETCH = 1024


class WindowSearch:
    """The windows of one length, ready to be searched."""

    def __init__(self, windows: np.ndarray):
        self.windows = windows
        n, self.length = windows.shape
        self.block = min(2, self.length)
        self.mask = (1 << max(12, int(4 * n * self.length).bit_length())) - 1
        self.shift = np.full(self.mask + 1, self.length - self.block + 1, np.int32)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._hash(windows.T, end), self.length - 1 - end)
        suffix = self._hash(windows.T, self.length - 1)
        self.order = np.argsort(suffix, kind="stable")
        self.first = np.searchsorted(suffix[self.order], np.arange(self.mask + 2))

    def _hash(self, ids: np.ndarray, end) -> np.ndarray:
        h = ids[end].astype(np.int64) * 2654435761
        if self.block == 2:
            h += ids[end - 1].astype(np.int64) * 40503
        return (h ^ (h >> 15)) & self.mask

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of last words, and window numbers, of all occurrences in ``ids``."""
        starts = np.arange(0, len(ids), STRETCH)
        at, stop = np.maximum(starts, self.length - 1), np.minimum(starts + STRETCH, len(ids))
        found_at, found = [], []
        while True:
            going = at < stop
            if not going.all():
                at, stop = at[going], stop[going]
            if not len(at):
                break
            h = self._hash(ids, at)
            shift = self.shift[h]
            ends = np.flatnonzero(shift == 0)
            if len(ends):
                low, high = self.first[h[ends]], self.first[h[ends] + 1]
                count = high - low
                position = np.repeat(at[ends], count)
                candidate = self.order[
                    np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
                ]
                for back in range(self.length):
                    same = ids[position - back] == self.windows[candidate, self.length - 1 - back]
                    position, candidate = position[same], candidate[same]
                found_at.append(position)
                found.append(candidate)
            at = at + np.maximum(shift, 1)
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate(found_at), np.concatenate(found)


class Benchmark:
    """Windows of a block of test items: a vocabulary, and a search for each length."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words((text or "").encode())]
            for k in range(max(1, len(ids) - window + 1) if ids else 0):
                own = owners.setdefault(tuple(ids[k : k + window]), set())
                if item_id is not None:
                    own.add(str(item_id))
        lengths: dict[int, list[tuple[int, ...]]] = {}
        for w in owners:
            lengths.setdefault(len(w), []).append(w)
        self.searches = [
            (WindowSearch(np.array(ws, np.int32)), [sorted(owners[w]) for w in ws]) for _, ws in sorted(lengths.items())
        ]

    def scan(
        self, batch: Sequence[bytes], spans: Sequence[Sequence[int]], items: Sequence[Sequence[str]]
    ) -> Iterator[tuple[int, list[int], list[str]]]:
        """For each text: its words, the hit stretches [start, stop, ...] and the items found.

        ``spans`` and ``items`` hold what earlier blocks have found.
        """
        split = [words(t) for t in batch]
        n = np.array([len(w) for w in split])
        # A zero follows each text, so that no occurrence runs from one text into the next.
        first = np.concatenate([[0], np.cumsum(n + 1)])
        ids = np.zeros(first[-1], np.int32)
        for k, ws in enumerate(split):
            ids[first[k] : first[k] + n[k]] = np.fromiter(map(self.vocabulary.get, ws, repeat(0)), np.int32, n[k])
        hit = np.zeros(len(ids) + 1, bool)
        seen: dict[int, set[str]] = {k: set(x) for k, x in enumerate(items) if x}
        for k, x in enumerate(spans):
            for start, stop in zip(x[::2], x[1::2]):
                hit[first[k] + start : first[k] + stop] = True
        for search, owners in self.searches:
            at, window = search.find(ids)
            for back in range(search.length):
                hit[at - back] = True
            doc = np.searchsorted(first, at, "right") - 1
            for k, w in np.unique(np.stack([doc, window], 1), axis=0).tolist() if len(at) else ():
                seen.setdefault(k, set()).update(owners[w])
        edges = np.flatnonzero(hit[1:] != hit[:-1]) + 1
        edges = np.concatenate([[0], edges]) if hit[0] else edges
        owner = np.searchsorted(first, edges, "right") - 1
        # A stretch may end on the zero after its text, which is still the same text's place.
        low, high = np.searchsorted(owner, np.arange(len(batch))), np.searchsorted(owner, np.arange(len(batch)), "right")
        for k in range(len(batch)):
            yield int(n[k]), (edges[low[k] : high[k]] - first[k]).tolist(), sorted(seen.get(k, ()))


def benchmark_blocks(benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> Iterator[Benchmark]:
    """The test items in blocks of about ``block_bytes``, one at a time on the driver."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        yield Benchmark(((r.item_id, r.text) for r in part.toLocalIterator()), window)


def mark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str] | None = None,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the benchmark's windows in every document.

    Returns ``document`` (a struct of the columns in ``keep``, all by default),
    ``n_words``, ``spans`` (start and stop word of each hit stretch, one after
    the other) and ``items`` (ids of the items found, sorted as strings).

    A null or empty text has no words and no hits, and a null item text no
    window.  An item without an id still marks words but names no item.  Repeated
    rows are marked alike; an empty benchmark marks nothing.
    """
    sc = docs.sparkSession.sparkContext
    state = carried(docs, keep).withColumns(
        {"n_words": F.lit(0), "spans": F.array().cast("array<int>"), "items": F.array().cast("array<string>")}
    )
    schema = state.schema
    arrow = {"n_words": pa.int32(), "spans": pa.list_(pa.int32()), "items": pa.list_(pa.string())}
    for block in benchmark_blocks(benchmark, window, block_bytes):
        sent = sc.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for k in range(0, whole.num_rows, 1000):
                    batch = whole.slice(k, 1000)
                    rows = sent.value.scan(
                        texts(batch), batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                    )
                    made = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("document"), batch.column("text")]
                        + [pa.array(x, t) for x, t in zip(made, arrow.values())],
                        names=["document", "text", *arrow],
                    )

        state = state.mapInArrow(scan, schema)
    return state.drop("text")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, hit words, and the test items found in it."""
    found = mark_passages(docs, benchmark, keep=["doc_id"])
    # Taking turns: start - n, then stop - (start - n), which is n and the stretch's length.
    hit = F.expr("aggregate(spans, 0L, (n, x) -> x - n)")
    return found.select(
        "document.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no passage of the benchmark occurs, with their own columns."""
    return mark_passages(docs, benchmark).where(F.size("spans") == 0).select("document.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of each."""
    return contamination_report(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
