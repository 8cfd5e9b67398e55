"""Language identification: held-out accuracy, odd texts, and pieces of long texts."""

import numpy as np

from revertex.llm import language_id


def test_held_out_accuracy(spark, sf001):
    made = language_id.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = made.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200
    assert np.mean([r.lang_pred == r.lang for r in rows]) >= 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    """Made-up languages of a few words."""
    rows = [(k, ["the cat and a dog", "der hund und eine katze"][k % 2] * (k % 5 + 1), ["en", "de"][k % 2]) for k in range(80)]
    docs = spark.createDataFrame(rows + [(90, "x", None), (91, None, "en"), (92, "", "de")], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    odd = [(1, None, "x"), (2, "", "x"), (3, "12 %$ 4", "x"), (4, "DER HUND", "x"), (5, "the " * 400_000, "x"), (5, "the " * 400_000, "x")]
    made = language_id.identify(spark.createDataFrame(odd, "doc_id long, text string, score string"), model).collect()
    assert sorted((r.document.doc_id, r.lang_pred) for r in made) == [
        (1, "und"), (2, "und"), (3, "und"), (4, "de"), (5, "en"), (5, "en"),
    ]
    none = docs.where("false")
    assert language_id.train(none) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}
    assert language_id.identify(none, model).count() == 0


def test_pieces_hold_every_ngram(monkeypatch):
    texts = ["", "abcdefg", "é", "hello there world", "ab"]
    grams = lambda: [sorted(np.concatenate([g.ravel() for o, _, g in language_id.ngrams([t])] or [[]])) for t in texts]
    whole = grams()
    monkeypatch.setattr(language_id, "PIECE", 5)
    assert grams() == whole and [len(g) for g in whole] == [3 * len(t) for t in texts]
