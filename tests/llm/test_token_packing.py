"""Packing: rows against a plain best-fit search, and texts back from packed rows."""

import os
import random
from collections import defaultdict

import numpy as np

from revertex.llm.token_packing import best_fit, encode, encoding, pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_best_fit_equals_plain_search():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.randint(1, 20) for _ in range(rng.randrange(60))]
        rows, room = [], []
        for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
            fits = [(r, j) for j, r in enumerate(room) if r >= lengths[k]]
            if not fits:
                rows.append(0)
                room.append(20)
                fits = [(20, len(room) - 1)]
            room[min(fits)[1]] -= lengths[k]
        made = best_fit(np.array(lengths, int), 20)
        assert sorted(k for row in made for k in row) == list(range(len(lengths)))
        assert sorted(20 - sum(lengths[k] for k in row) for row in made) == sorted(room)


def test_round_trip(spark):
    rng = random.Random(1)
    texts = [None, "", "  two  spaces\n\n", "é中\U0001f600", "x" * 50_000, " " * 9000, "word " * 30_000]
    texts += ["".join(rng.choice("ab c\n") for _ in range(rng.randrange(900))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, sequence long")
    rows = pack_documents(docs.repartition(3), VOCABULARY, length=256, group=20_000).collect()
    assert len({r.sequence for r in rows}) == len(rows)
    parts, filled = defaultdict(dict), 0
    for r in rows:
        ids = np.frombuffer(r.input_ids, "<u2")
        edges = r.cu_seqlens
        assert len(ids) == 256 and (ids[edges[-1] :] == 50256).all()
        assert r.position_resets == [e for e in edges if e < 256]
        filled += edges[-1]
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, edges, edges[1:]):
            parts[doc][offset] = ids[a:b]
    tokenizer = encoding(open(VOCABULARY, "rb").read())
    for k, text in enumerate(texts):
        offsets = sorted(parts[k])
        assert offsets == np.cumsum([0] + [len(parts[k][o]) for o in offsets])[:-1].tolist()
        ids = np.concatenate([parts[k][o] for o in offsets]).tolist()
        assert ids.pop() == 50256 and tokenizer.decode(ids) == (text or "")
    assert filled > 0.95 * 256 * len(rows)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0


def test_long_runs_leave_other_tokens_alone():
    tokenizer = encoding(open(VOCABULARY, "rb").read())
    rng = random.Random(3)
    words = " ".join(rng.choice(["ordinary", "words", "it's", "12,5", "\x1c\x85", "\u3000", "\n\n"]) for _ in range(3000))
    for run in ("中文、" * 3000, "aB3+/" * 2000):  # no white space, but many pieces
        assert encode(tokenizer, f"{words}{run}\n\n{words}") == tokenizer.encode_ordinary(f"{words}{run}\n\n{words}")
    made = encode(tokenizer, f"{words}\n\n{'x' * 10_000}\n\n{words}")
    around = tokenizer.encode_ordinary(f"{words}\n\nx\n\n{words}")
    first = around.index(tokenizer.encode_ordinary("x")[0])
    assert made[:first] == around[:first] and made[first - len(around) + 1 :] == around[first + 1 :]
