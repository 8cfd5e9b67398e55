"""Mixing sources: the targets, and how near the sample comes to them."""

import random
import re
from collections import Counter

import pytest

from revertex.llm.source_mixing import _units, expected_copies, mix, mix_report, source_targets


def waterfill(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Hand out the budget by weight again and again, until no source is above its bound."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, budget = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in target]
        level = (budget - sum(target.values())) / max(1, sum(weight[s] for s in free))
        full = [s for s in free if weight[s] * level >= most * sizes[s]]
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: most * sizes[s] for s in full}


@pytest.mark.parametrize("sizes", [{"a": 10}, {"b": 5, "a": 100, None: 3, "é": 40, "Z": 0}, {f"s{k}": k * k for k in range(40)}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame([*sizes.items()], "source string, source_size long")
    made = {r.source: r.target for r in source_targets(rows).collect()}
    assert made == pytest.approx(waterfill(sizes))


def test_sample_comes_near_its_target(spark):
    """Made-up sources: many short texts, a few very long ones, nulls, and a repeated row."""
    rng = random.Random(3)
    rows = [(k, "big", "w " * rng.randrange(1, 40)) for k in range(3000)]
    rows += [(5000 + k, "long", "w\\n" * 10 ** rng.randrange(1, 5)) for k in range(60)]
    rows += [(7000 + k, None, "w w x") for k in range(50)] + [(8000, "none", None), (8001, "none", ""), (1, "big", "w w")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    made = mix_report(docs).collect()
    assert sorted(made) == sorted(mix_report(docs.repartition(2)).collect())
    assert len(made) == len(rows)
    source, taken, target = {k: s for k, s, _ in rows}, Counter(), {}
    for r in made:
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= max(5, 0.01 * target[s]) for s in target)
    words = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, _, t in rows}
    assert all(r.size in (words[r.doc_id], 2) or r.doc_id == 1 for r in made)
    mixed = Counter(r.doc_id for r in mix(docs).collect())
    assert mixed == Counter({k: n for k, n in sum((Counter({r.doc_id: r.copies}) for r in made), Counter()).items() if n})


def test_unequal_lengths_share_one_sample(spark):
    """The second source in order is sampled; its lengths have unequal odds and are ranked together."""
    rows = [(k, "a", "w " * 50) for k in range(4000)] + [(k, "b", "w " * (4, 32, 256)[k % 3]) for k in range(10000, 19000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    expected = {r.key.source: r.expected for r in expected_copies(_units(docs)).collect()}["b"]
    wanted = {size: expected[size.bit_length()] for size in (4, 32, 256)}
    assert wanted[4] > wanted[256]
    copies, n = Counter(), Counter()
    for seed in range(3):
        for r in mix_report(docs, seed).where("size <> 50").collect():
            copies[r.size] += r.copies
            n[r.size] += 1
    assert {size: copies[size] / n[size] for size in n} == pytest.approx(wanted, abs=0.02)


def test_null_and_repeated_ids_do_not_tie(spark):
    """Made-up sources whose rows share an id, or id and text."""
    rows = [(None, "a", f"w{k} " * 10) for k in range(400)] + [(None, "b", "same " * 10)] * 400 + [(7, "c", f"x{k} " * 10) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    made = mix(docs).groupBy("source").count().collect()
    target = waterfill({"a": 4000, "b": 4000, "c": 4000})
    assert {r.source: r["count"] * 10 for r in made} == pytest.approx(target, rel=0.01)
    report = mix_report(docs).collect()
    assert len(report) == 1200 and all(r.taken <= 20 for r in report) and sum(r.taken for r in report) == sum(r["count"] * 10 for r in made)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_report(empty).count() == 0 and mix(empty).count() == 0
