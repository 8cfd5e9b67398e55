"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter

import numpy as np
import pytest

from revertex.llm.spelling_variants import spelling_variants


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def by_pairs(texts, shortest=6, occurrences=5):
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = Counter("".join(c.lower() if c.isascii() else c for c in r) for r in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= occurrences}
    forms, made = {}, []
    for w in counts:
        others = sorted((-counts[v], v) for v in counts if near(w, v))
        forms[w] = others[0][1] if others and -others[0][0] >= 5 * counts[w] else None
        made.append((w, len(others)))
    def root(w):
        return w if forms[w] is None else root(forms[w])
    return sorted((w, forms[w], root(w), counts[w], n, counts.get(forms[w])) for w, n in made)


def test_equals_all_pairs(spark):
    # Invented words over few letters, so that many are near each other, with double letters and accents.
    pick = np.random.default_rng(5)
    words = ["".join(pick.choice(list("aabé"), pick.integers(5, 9))) for _ in range(500)]
    texts = [" ".join(pick.choice(words, 40)) for _ in range(300)]
    texts += ["Straße Ünder Étude ÉTUDE"] * 6 + ["letter " * 700 + "lettter " * 30 + "letttter " * 6, None, "", "12 !", "x" * 30_000] * 1
    texts += ["y" * 3000] * 5 + ["y" * 2999 + " " + "é" * 6 + "×÷"] * 25
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string").repartition(5)
    made = spelling_variants(docs).collect()
    assert sorted(map(tuple, made), key=lambda r: r[0]) == by_pairs(texts)
    assert {r.word: r.root for r in made}["letttter"] == "letter"


@pytest.mark.parametrize("texts", [[], [None, "", "1 2 3"]])
def test_no_words(spark, texts):
    assert spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).count() == 0
