"""Benchmark passages in documents, against a search that tries every position."""

import hashlib
import random
import re

from revertex.llm.decontamination import clean_documents, contamination_report, mark_passages

DOCS = "doc_id long, text string, n_words string"


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items):
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            for k in range(max(1, len(own) - 9) if own else 0):
                window = own[k : k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        if item_id is not None:
                            found.add(str(item_id))
        ids = ",".join(sorted(found))
        out[doc_id] = (len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    return out


def rows():
    """Made-up texts over a few words, so that windows overlap, repeat and nearly match."""
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choice(["ab", "Ba", "é", "x9", "zz"]) for _ in range(n))
    items = [(k, make(rng.choice([1, 3, 9, 10, 11, 25]))) for k in range(3, 20)]
    items += [(None, "lonely words without id"), (20, None), (21, "..."), (3, items[0][1]), (22, items[5][1])]
    docs = [(k, make(rng.randrange(60))) for k in range(60)]
    docs += [(100, None), (101, ""), (102, "Some LONELY, words-without id."), (103, make(9) + " " + items[7][1] + "!")]
    docs += [(104, " ".join(["far"] * 3000) + " " + items[9][1] + " far" * 3000), (105, items[9][1])]
    return docs, items


def report(spark, docs, items, **options):
    d = spark.createDataFrame([(*x, "clash") for x in docs], DOCS).repartition(3)
    b = spark.createDataFrame(items, "item_id long, text string")
    if not options:
        return {r.doc_id: tuple(r)[1:] for r in contamination_report(d, b).collect()}
    return mark_passages(d, b, **options)


def test_equals_brute_force(spark):
    docs, items = rows()
    assert report(spark, docs, items) == brute_force(docs, items)


def test_blocks_of_the_benchmark_add_up(spark):
    docs, items = rows()
    whole = {r.document.doc_id: (r.n_words, r.spans, r.items) for r in report(spark, docs, items, window=10).collect()}
    cut = {r.document.doc_id: (r.n_words, r.spans, r.items) for r in report(spark, docs, items, block_bytes=200).collect()}
    assert cut == whole


def test_clean_documents_keep_their_columns(spark):
    docs, items = rows()
    d = spark.createDataFrame([(*x, "own") for x in docs], DOCS)
    kept = clean_documents(d, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == d.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, v in brute_force(docs, items).items() if not v[4]}


def test_empty_tables(spark):
    docs, items = rows()
    assert report(spark, [], items) == {}
    assert not any(x[4] for x in report(spark, docs, []).values())
