"""Near duplicates: signatures against exact similarity, and groups against all pairs."""

import random
from collections import Counter

import numpy as np

from revertex.llm import bagminhash, near_dedup


def bag(text):
    ws = text.split()
    return Counter(tuple(ws[k : k + 5]) for k in range(max(1, len(ws) - 4))) if ws else Counter()


def jaccard(a, b):
    both = sum((a & b).values())
    return both / max(1, sum(a.values()) + sum(b.values()) - both)


def brute_groups(rows):
    """Every document's smallest connected id, from all pairs."""
    bags, label = {k: bag(t or "") for k, t in rows}, {k: k for k, _ in rows}
    links = [(a, b) for a in bags for b in bags if a < b and bags[a] and jaccard(bags[a], bags[b]) >= 0.8]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_signatures_are_unbiased():
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abc") for _ in range(300)) for _ in range(2)]
    texts += [f"{texts[0]} {texts[1][:200]}", "a b c d e f " * 40, "a b c d e f " * 25]
    bags = bagminhash.shingles([t.encode() for t in texts])
    made = bagminhash.signatures(bags, 6000)
    for i in range(len(texts)):
        for j in range(i):
            true = jaccard(bag(texts[i]), bag(texts[j]))
            assert abs(bagminhash.similarity(bags[i], bags[j]) - true) < 1e-9
            assert abs((made[i] == made[j]).mean() - true) < 0.03


def test_groups_equal_all_pairs(spark):
    """Made-up families of edited texts, chains, copies and unlike texts."""
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(5000)}"
    rows = []
    for size, edits in ((2, 1), (40, 3), (5, 9), (3, 0)):
        base = [word() for _ in range(200)]
        rows += [edited(rng, base, edits) for _ in range(size)]
    chain = [word() for _ in range(150)]
    for k in range(12):
        chain[k * 12] = f"link{k}"
        rows.append(" ".join(chain))
    rows += [" ".join(word() for _ in range(rng.randrange(1, 300))) for _ in range(60)]
    rows += [None, "", "?!", "one two", "one two", "one two three", rows[0], rows[0], "a b " * 50_000, "a b " * 49_000]
    rng.shuffle(rows)
    rows = [(k * 3, t) for k, t in enumerate(rows)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, bands int").repartition(3)
    truth = brute_groups([(k, (t or "").replace("?!", "")) for k, t in rows])
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == truth
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(truth.values()))


def test_one_row_of_each_group(spark):
    """Repeated and null ids, and an id with two texts."""
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(60)) for x in "abcd")
    rows = [(1, a), (1, a), (2, f"{a} end"), (2, b), (None, c), (None, c), (None, a), (3, d), (None, d), (4, None), (4, None), (None, "?!")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, digest int").repartition(3)
    kept = near_dedup.without_near_duplicates(docs)
    expected = [(1, a), (2, b), (None, c), (3, d), (4, None), (4, None), (None, "?!")]
    assert kept.columns == docs.columns
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(repr, expected))


def test_repeated_ids_join_no_unlike_texts(spark):
    a, b = (" ".join(f"{x}{k}" for k in range(60)) for x in "ab")
    rows = [(5, a), (5, b), (6, a), (7, b), (None, "c d"), (None, "c d"), (8, None), (5, ""), (9, f"{a} end"), (None, None)]
    docs = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "doc_id long, text string, place long")
    made = {(r.doc_id, r.class_id) for r in near_dedup.near_duplicates(docs).collect()}
    of = lambda doc_id: {c for d, c in made if d == doc_id}
    assert of(6) == of(9) and of(6) < of(5) and of(7) < of(5) and len(of(5)) == 3 and of(6) != of(7)
    assert of(8) == {8} and len(of(None)) == 2 and not (of(None) - {None}) & of(5)


def test_links_missed_by_leaders():
    """Two texts that are alike, in a bucket whose other texts are not like them."""
    import pandas as pd

    rng = random.Random(1)
    base = [str(k) for k in range(100)]
    texts = [" ".join(base), edited(rng, base, 1), " ".join(map(str, range(200, 300)))]
    bags = [b.tobytes() for b in bagminhash.shingles([t.encode() for t in texts])]
    found = near_dedup._between_components(pd.DataFrame({"id": [1, 2, 3], "component": [1, 2, 3], "bag": bags}), 0.8)
    assert {frozenset(r) for r in found.itertuples(index=False)} == {frozenset((1, 2))}


def test_components(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 50 + k) for k in range(10)] + [(7, 7)]
    made = near_dedup.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.component for r in made} == {k: 0 for k in range(41)} | {k: 50 for k in [*range(50, 60), 100]}


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert np.array_equal(bagminhash.shingles([]), [])
