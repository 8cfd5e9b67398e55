"""Shards of near equal bytes: balance, slots, and where equal texts go."""

import random
import zlib
from collections import Counter, defaultdict

from revertex.llm.sharding import shard_report, write_shards


def check(rows, made, shards, slack):
    texts, where, load, slots = dict(rows), defaultdict(set), Counter(), defaultdict(list)
    assert Counter(r.doc_id for r in made) == Counter(k for k, _ in rows)
    for r in made:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        where[data].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(load.values()) / shards
    assert max(abs(load[s] - share) for s in range(shards)) <= slack * share
    weight = Counter()
    for k, t in rows:
        weight[(t or "").encode()] += len((t or "").encode()) + 1
    assert all(len(s) == 1 for t, s in where.items() if weight[t] <= share)


def test_balance_with_copies(spark):
    rng = random.Random(1)
    texts = ["é" * rng.randrange(400) for _ in range(3000)] + ["hot text" * 9] * 4000 + ["warm" * 30] * 300 + [None, ""] * 20
    rows = [(k * 17, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, size int").repartition(5)
    check(rows, shard_report(docs, 7).collect(), 7, 0.03)


def test_files(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    made = shard_report(docs).collect()
    check(rows, made, 16, 0.02)
    write_shards(docs, str(tmp_path / "shards"))
    read = spark.read.parquet(str(tmp_path / "shards")).select("document.doc_id", "shard", "slot").collect()
    assert {tuple(r) for r in read} == {(r.doc_id, r.shard, r.slot) for r in made}


def test_few_rows(spark):
    assert shard_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    made = shard_report(spark.createDataFrame([(1, "a" * 10**6), (2, None)], "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in made) == [1, 2]
