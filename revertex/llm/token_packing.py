"""Tokenize documents and pack them into rows of one length.

Each task encodes its documents and packs them in groups of some million tokens,
by best-fit decreasing: from the longest to the shortest, a segment goes into the
row with the least room that still holds it.  A segment tree over the possible
amounts of room finds that row.  A document longer than a row is cut into full
rows and a rest, and no token is lost.  Documents are not shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tokens of a row.
LENGTH = 2048
#: Tokens that are packed together.
GROUP = 3_000_000
#: The vocabulary's split of a text into pieces, as its publisher states it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer pieces are encoded in parts of this many characters, because merging takes long there.
RUN = 4096
#: Only texts with such a run can hold a longer piece.
_LONG_RUN = re.compile(rf"\S{{{RUN}}}|\s{{{RUN}}}")


class RoomTree:
    """Open rows by their room, with a search for the least room of at least a given size."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The row with the least room of ``need`` or more, and that room; the row is taken out."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of segment numbers, none longer than ``capacity``, by best-fit decreasing."""
    rows: list[list[int]] = []
    tree = RoomTree(capacity)
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        found = tree.take(need)
        if found is None:
            rows.append([])
            found = len(rows) - 1, capacity
        rows[found[0]].append(k)
        if found[1] > need:
            tree.put(found[0], found[1] - need)
    return rows


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; a Python worker builds it once."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def encode(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """The tokenizer's ids of a text; only single pieces longer than ``RUN`` are cut."""
    if not _LONG_RUN.search(text):
        return tokenizer.encode_ordinary(text)
    pieces = (m.span() for m in regex.finditer(PATTERN, text))
    parts = (text[k : min(k + RUN, end)] for start, end in pieces for k in range(start, end, RUN))
    return [token for part in parts for token in tokenizer.encode_ordinary(part)]


def pack(segments: list[tuple[int | None, int, np.ndarray]], length: int, end: int, dtype: type, first: int) -> pa.RecordBatch:
    """Rows from segments of (doc_id, offset in the document, tokens)."""
    made = {name: [] for name in ("sequence", "input_ids", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets")}
    sizes = np.array([len(tokens) for _, _, tokens in segments])
    for number, row in enumerate(best_fit(sizes, length), first):
        ids = np.full(length, end, dtype)
        edges = np.concatenate([[0], np.cumsum(sizes[row])])
        ids[: edges[-1]] = np.concatenate([segments[k][2] for k in row])
        made["sequence"].append(number)
        made["input_ids"].append(ids.tobytes())
        made["cu_seqlens"].append(edges)
        made["position_resets"].append(edges if edges[-1] < length else edges[:-1])
        made["doc_ids"].append([segments[k][0] for k in row])
        made["doc_offsets"].append([segments[k][1] for k in row])
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    types = [pa.int64(), pa.binary(), ints, ints, longs, longs]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(made.values(), types)], names=[*made])


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """Packed rows of ``length`` tokens from ``doc_id`` and ``text``.

    ``vocabulary`` is a rank file that the driver can read; its content is sent
    to the tasks.  The first id beyond it ends every document and fills the rows.

    * ``sequence``: a number unique to the row
    * ``input_ids``: the row's ids, little-endian, two bytes each (four for vocabularies beyond 65,535)
    * ``cu_seqlens``: 0 and the end of each segment
    * ``position_resets``: where positions start again from 0: at each segment, and where the filling begins
    * ``doc_ids``, ``doc_offsets``: each segment's document, and its first token's place in there

    A null or empty text is its end token alone, so every document is in some
    row.  Repeated rows are packed each.  An empty table gives an empty one.
    """
    with open(vocabulary, "rb") as f:
        content = f.read()
    end = max(int(line.split()[1]) for line in content.splitlines() if line) + 1
    dtype = np.dtype("<u2" if end < 1 << 16 else "<u4")
    sent = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(sent.value)
        number = TaskContext.get().partitionId() << 33
        segments, held = [], 0
        for b in batches:
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                tokens = np.array([*encode(tokenizer, text.as_py() or ""), end], dtype)
                segments += [(doc_id, k, tokens[k : k + length]) for k in range(0, len(tokens), length)]
                held += len(tokens)
                if held >= group:
                    made = pack(segments, length, end, dtype, number)
                    number += made.num_rows
                    segments, held = [], 0
                    yield made
        if segments:
            yield pack(segments, length, end, dtype, number)

    lists = "cu_seqlens array<int>, position_resets array<int>, doc_ids array<long>, doc_offsets array<long>"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"sequence long, input_ids binary, {lists}")


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as packed rows of token ids; the vocabulary is a file of ``TOKENIZER_DIR`` by default."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
