"""The toxicity network: gradients, windows to the end of a text, and held-out labels."""

import random

import numpy as np

from revertex.llm import gru, toxicity


def test_gradients_match_differences():
    """The step that one example causes is checked against numeric slopes of its loss."""
    network = gru.Network({b"bad": 1, b"good": 2}, seed=3)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    windows, labels = [[b"bad", b"thing", b"good"], [b"good"]], np.array([1.0, 0.0])
    found = {}
    network._adam = lambda g, rate: found.update(g)
    nothing = type("Never", (), {"random": lambda self, n: np.ones(n)})()
    loss = lambda: network.learn(windows, labels, 0.1, nothing)
    loss()
    slopes = dict(found)
    for name, value in network.p.items():
        flat, slope = value.reshape(-1), slopes[name].reshape(-1)
        for k in np.argsort(-np.abs(slope))[:3]:
            flat[k] += 1e-3
            up = loss()
            flat[k] -= 2e-3
            down = loss()
            flat[k] += 1e-3
            assert abs((up - down) / 2e-3 - slope[k]) < 1e-3 + 0.02 * abs(slope[k]), name


def test_held_out_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    made = toxicity.document_toxicity(spark, f"{data_root}/sf0.1")
    rows = made.join(labels, "doc_id").where("held_out").collect()
    toxic = [r for r in rows if r.toxic]
    assert len(toxic) >= 50 and np.mean([r.predicted for r in toxic]) >= 0.85
    assert np.mean([r.predicted for r in rows if not r.toxic]) <= 0.02


def test_whole_texts_are_read(spark):
    """Made-up documents: an invented insult marks the toxic ones."""
    rng = random.Random(0)
    text = lambda n: " ".join(rng.choice(["so", "it", "was", "here", "then", "we", "all"]) for _ in range(n))
    rows = [(k, text(20) + (" blorg " if k % 2 else " ") + text(20), "x") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(1000, None)], "doc_id long, toxic int")
    network = toxicity.train(docs, labels)
    odd = [(1, None), (2, ""), (3, "?!"), (4, text(30_000) + " Blorg!"), (5, text(30_000)), (5, "x" * 10**6)]
    made = toxicity.score(spark.createDataFrame([(*r, "own") for r in odd], docs.schema), network).collect()
    assert {r.document.doc_id: r.score >= 0.5 for r in made if (r.document.text or "").count(" ") > 9} == {4: True, 5: False}
    assert all(0 <= r.score <= 1 for r in made) and len(made) == len(odd)
    assert toxicity.train(docs, labels.where("toxic = 1")) is None
    assert {r.score for r in toxicity.score(docs, None).collect()} == {0.0}
    assert toxicity.score(docs.where("false"), network).count() == 0
