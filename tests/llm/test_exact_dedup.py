"""Exact copies: against reference SQL, and on odd rows with few counters."""

import hashlib
from collections import defaultdict
from pathlib import Path

import duckdb
import pytest

from revertex.llm import exact_dedup

SQL = Path(exact_dedup.__file__).with_name("exact_copies.sql").read_text()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_reference_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{data}/documents.parquet'")
    made = [tuple(r) for r in exact_dedup.exact_copies(spark, data).collect()]
    assert sorted(made, key=repr) == sorted(duckdb.sql(SQL).fetchall(), key=repr)


def test_frequent_and_rare_texts_agree(spark):
    texts = ["hot"] * 500 + ["warm"] * 40 + [None, "", "", "a\u0000b", "a", "x" * 200_000, "x" * 200_000]
    texts += [f"single {k}" for k in range(100)]
    rows = [(k * 7 % 1009, t, "clash") for k, t in enumerate(texts)]
    rows += [(3, "hot", "clash"), (3, "hot", "clash"), (2000, "hot", "clash"), (2000, "hot", "clash"), (2001, "twice", ""), (2001, "twice", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(4)
    groups = defaultdict(list)
    for k, t, _ in rows:
        groups[hashlib.sha256((t or "").encode()).hexdigest()].append(k)
    made = exact_dedup.mark_copies(docs, frequent=2, counters=8).collect()
    assert len(made) == len(rows)
    assert all((r.keep_id, r.group_size) == (max(g := groups[r.digest.hex()]), len(g)) for r in made)
    assert {(r.digest.hex(), r.doc_id) for r in made if r.kept} == {(d, max(g)) for d, g in groups.items()}
    assert sum(r.kept for r in made) == len(groups)
    left = exact_dedup.without_copies(docs, frequent=2, counters=8)
    assert left.columns == docs.columns
    assert sorted((hashlib.sha256((r.text or "").encode()).hexdigest(), r.doc_id) for r in left.collect()) == sorted(
        (d, max(g)) for d, g in groups.items()
    )


def test_copies_without_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (None, "b")], "doc_id long, text string")
    for frequent in (1, 2):
        made = exact_dedup.mark_copies(docs, frequent=frequent, counters=8).collect()
        assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in made) == [(0, 2, False), (0, 2, True), (1, 2, False), (1, 2, True)]
        assert sorted((r.doc_id or 0, r.text) for r in exact_dedup.without_copies(docs).collect()) == [(0, "a"), (1, "b")]


def test_empty_table(spark):
    assert exact_dedup.mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
