"""Shared lines: against reference SQL, and against a loop on odd rows with many small shards."""

from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest

from revertex.llm import repeated_lines
from revertex.llm.line_index import PerfectHash

SQL = Path(repeated_lines.__file__).with_name("shared_line_report.sql").read_text()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, folder, data_root):
    data = str(data_root / folder)
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{data}/documents.parquet'")
    made = repeated_lines.shared_line_report(spark, data).drop("most_shared").collect()
    assert sorted(map(tuple, made)) == sorted(duckdb.sql(SQL).fetchall())


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(3).integers(0, 2**64, (5000, 2), np.uint64)
    keys[:100, 0] = 7  # equal first halves are told apart by the second
    numbers = PerfectHash.build(keys[:, 0], keys[:, 1]).numbers(keys[:, 0], keys[:, 1])
    assert sorted(numbers) == list(range(5000))


def by_loop(rows):
    def key(line):
        key = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if c.isascii() else c for c in key)

    holders = defaultdict(list)
    for doc_id, text, _ in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(doc_id)
    made = []
    for doc_id, text, clash in rows:
        lines = (text or "").split("\n")
        keeps = {k: max((x for x in holders[k] if x is not None), default=None) for k in map(key, lines)}
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or keeps[key(x)] == doc_id]
        made.append((doc_id, "\n".join(kept) if text is not None else None, len(lines), len(lines) - len(kept), clash))
    return made


def test_equals_a_loop_on_odd_rows(spark):
    # Invented texts with shared lines of many kinds.
    footer, accents, short = "All rights reserved, 2024", "É" * 19 + "x", "é" * 19
    rows = [(k, f"text {k}\n  {footer.upper() if k % 2 else footer}\t\n{accents}\n{short}", "own") for k in range(60)]
    rows += [(200 + k, f"shared line number {n:05d} of many\n" * 2 + "end", "own") for n in range(40) for k in range(n % 5)]
    rows += [(None, footer, "own"), (None, "only in rows without an id", "own"), (None, "only in rows without an id", "own")]
    rows += [(None, "only in rows without an id", "own"), (300, None, None), (301, "", None), (302, footer, None)]
    rows += [(303, "\n".join(f"long text, line {k}" for k in range(30_000)), None), (59, rows[59][1], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string").repartition(5)
    marked = repeated_lines.mark_repeated_lines(docs, shard_keys=4, shards_sent=3).collect()
    made = [(r.document.doc_id, r.text, r.n_lines, r.n_dropped, r.document.n_lines) for r in marked]
    assert sorted(made, key=repr) == sorted(by_loop(rows), key=repr)
    assert max(r.most_shared for r in marked) == 63


def test_texts_keep_their_columns(spark):
    docs = spark.createDataFrame([(k, f"{k}\na line that all of them have", "x") for k in range(3)], "doc_id long, text string, `a.b` string")
    made = repeated_lines.without_repeated_lines(docs)
    assert made.columns == docs.columns
    assert sorted(r.text for r in made.collect()) == ["0", "1", "2\na line that all of them have"]
    assert repeated_lines.mark_repeated_lines(docs.limit(0)).count() == 0
