"""Toxicity of documents, from a recurrent network over all their windows.

Every text is read in overlapping windows of words, to its end.  A bidirectional
gated recurrent network (``gru.py``) scores each window, and the document's
score is that of its most toxic window.

Labels say only that a document is toxic, not where.  So the network learns from
a few windows of each labelled document first, and then from the window that it
finds most toxic itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revertex.llm import gru
from revertex.llm.rows import carried, texts, words
from revertex.session import cut_lineage

WINDOW = 32
STRIDE = 16
#: Labelled documents that the network is trained on, at most (in expectation), half of them toxic if there are enough.
SAMPLE_ROWS = 2_500
#: UTF-8 bytes of that sample, at most (in expectation).
SAMPLE_BYTES = 8_000_000
#: Training documents that must hold a word before it gets a vector of its own: so many, and this share of all.
LEAST_DOCUMENTS, LEAST_SHARE = 3, 1 / 400
#: Steps of training at least, where documents are few.
STEPS = 500
#: Distinct words whose inputs a task keeps.
KNOWN_WORDS = 200_000


class Scorer:
    """Scores texts with a trained network, keeping the inputs of words it has met."""

    def __init__(self, network: gru.Network):
        self.network = network
        self.known: dict[bytes, int] = {}
        self.inputs = np.zeros((1, 6 * gru.HIDDEN), np.float32)

    def numbers(self, split: list[list[bytes]]) -> list[np.ndarray]:
        """For each text, the places of its words' inputs in ``inputs``; place 0 is no word."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.inputs = {}, self.inputs[:1]
        new = dict.fromkeys(w for ws in split for w in ws if w not in self.known)
        if new:
            start = len(self.inputs)
            self.known.update(zip(new, range(start, start + len(new))))
            self.inputs = np.concatenate([self.inputs, self.network.projected(list(new))])
        return [np.fromiter(map(self.known.get, ws), np.int64, len(ws)) for ws in split]

    def renew(self) -> None:
        """Take the inputs of all known words from the network again, after it has learned."""
        if self.known:
            self.inputs = np.concatenate([self.inputs[:1], self.network.projected(list(self.known))])

    def windows(self, texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For chunks of windows: the text of each, its first word, and its logit."""
        n = np.array([len(t) for t in texts])
        ids = np.concatenate([*texts, np.zeros(WINDOW, np.int64)])
        count = 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE))
        owner = np.repeat(np.arange(len(n)), count)
        start = STRIDE * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
        first = np.cumsum(n) - n
        for k in range(0, len(owner), gru.CHUNK):
            own, begin = owner[k : k + gru.CHUNK], start[k : k + gru.CHUNK]
            step = begin + np.arange(WINDOW)[:, None]
            inside = step < n[own]
            a = self.inputs[np.where(inside, ids[np.minimum(first[own] + step, len(ids) - 1)], 0)]
            yield own, begin, self.network.forward(a, inside[..., None].astype(np.float32))[0]

    def logits(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For each text, given as ``numbers``, the logit of its most toxic window, and where that window begins."""
        best, where = np.full(len(texts), -np.inf), np.zeros(len(texts), np.int64)
        for own, begin, logit in self.windows(texts):
            order = np.argsort(logit)
            better = logit[order] > best[own[order]]
            own, begin, logit = own[order][better], begin[order][better], logit[order][better]
            best[own], where[own] = logit, begin  # the last of equal places, so the highest
        return best, where


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, size: int = SAMPLE_BYTES) -> tuple[list[tuple[int, str]], float]:
    """``(toxic, text)`` of a bounded sample of the labelled texts, in an order that reruns repeat.

    Also how many times likelier a toxic document was to be drawn than another.

    The ids are drawn from the labels and the texts' sizes, so that only the
    texts of the sample itself leave the tasks that read them.
    """
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sized = docs.where("text is not null").select("doc_id", F.octet_length("text").alias("bytes"))
    known = cut_lineage(sized.join(marked, "doc_id").withColumn("draw", F.xxhash64(F.lit("sample"), "doc_id")))
    counts = known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")).collect()
    rate = {r.toxic: min(1.0, rows / 2 / r.n, size / 2 / max(1, r["bytes"])) for r in counts}
    if len(rate) < 2:
        return [], 1.0
    share = F.pmod("draw", F.lit(1 << 30)) / float(1 << 30)
    drawn = known.where(share < F.when(F.col("toxic") == 1, rate[1]).otherwise(rate[0])).select("doc_id", "toxic", "draw")
    texts_of = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # about `rows` ids
    return [(r.toxic, r.text) for r in sorted(texts_of.collect(), key=lambda r: (r.draw, r.toxic, r.text))], rate[1] / rate[0]


def fit(sample: list[tuple[int, str]], seed: int = 0, passes: int = 8, batch: int = 128) -> gru.Network:
    """Train a network on ``(toxic, text)``; about as many steps for few texts as for many.

    A fifth of the texts is kept out.  Training goes on while it lowers their
    loss, and the best network is calibrated on them, so labels that no text
    explains are not learned by heart.
    """
    rng = np.random.default_rng(seed)
    split = [words(t.encode()) for _, t in sample]
    labels = np.array([y for y, _ in sample], np.float32)
    common = Counter(w for ws in split for w in set(ws))
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * len(split))
    network = gru.Network({w: k for k, w in enumerate(sorted(w for w, n in common.items() if n >= least), 1)}, seed)
    held = [k for k in range(0, len(split), 5)]
    some = [k for k, ws in enumerate(split) if ws and k % 5]
    passes = max(passes, min(30, STEPS * batch // max(1, 3 * len(some))))
    scorer = Scorer(network)
    numbered = scorer.numbers(split)
    best, kept, since, found = np.inf, network.p, 0, None
    for turn in range(passes):
        windows = []
        for k in some:
            any_start = lambda: STRIDE * int(rng.integers(1 + max(0, -(-(len(split[k]) - WINDOW) // STRIDE))))
            starts = [any_start() for _ in range(3)] if found is None else [found[k]]
            starts += [any_start()] if found is not None and not labels[k] else []
            windows += [(k, s) for s in starts]
        rng.shuffle(windows)
        for at in range(0, len(windows), batch):
            part = windows[at : at + batch]
            rate = 0.01 * (1 - 0.9 * turn / passes)
            network.learn([split[k][s : s + WINDOW] for k, s in part], labels[[k for k, _ in part]], rate, rng)
        scorer.renew()
        logits = scorer.logits([numbered[k] for k in held])[0]
        scale, shift = calibration(logits, labels[held])
        loss = float(np.mean(np.logaddexp(0, scale * logits + shift) - labels[held] * (scale * logits + shift)))
        since += 1
        if loss < best:
            best, since = loss, 0
            kept = {k: v.copy() for k, v in network.p.items()}
            kept["out"] *= np.float32(scale)
            kept["bias"] = (kept["bias"] * scale + shift).astype(np.float32)
        if since >= 3 and turn > passes // 2:
            break
        if turn + 1 >= passes // 3:
            found = dict(zip(some, scorer.logits([numbered[k] for k in some])[1]))
    network.p = kept
    return network


def calibration(logits: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> tuple[float, float]:
    """The scale and shift of logits that fit the labels best."""
    x, fitted = np.stack([logits, np.ones(len(logits))], 1), np.array([1.0, 0.0])
    hold = penalty * len(x) * np.array([1, 0.1])  # near the network's own logits
    for _ in range(50):  # Newton's method on the logistic loss
        p = gru.sigmoid(x @ fitted)
        slope = x.T @ (p - labels) + hold * (fitted - [1, 0])
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(hold)
        fitted = fitted - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return max(0.05, float(fitted[0])), float(fitted[1])


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> gru.Network | None:
    """A network from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``), or None without both classes."""
    sample, favour = training_sample(docs, labels, rows)
    if not sample:
        return None
    network = fit(sample)
    # The sample holds more toxic documents than the corpus; probabilities are to hold for the corpus.
    network.p["bias"] = network.p["bias"] - np.float32(np.log(favour))
    return network


def score(docs: DataFrame, network: gru.Network | None, keep: list[str] | None = None) -> DataFrame:
    """``document`` (the kept columns) and ``score``, the probability that the document is toxic.

    A null text is scored like an empty one, which has one window without words.
    Without a network every score is 0.
    """
    rows = carried(docs, keep)
    if network is None:
        return rows.select("document", F.lit(0.0).alias("score"))
    network.moments = {}
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(sent.value)
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                b = whole.slice(k, 500)
                logits = scorer.logits(scorer.numbers([words(t) for t in texts(b)]))[0]
                made = pa.array(gru.sigmoid(logits).astype(np.float64))
                yield pa.RecordBatch.from_arrays([b.column("document"), made], names=["document", "score"])

    return rows.mapInArrow(run, rows.select("document", F.lit(0.0).alias("score")).schema)


def training_rows() -> Column:
    """Documents that the network may learn from; the other fifth tests it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0


def harmless_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with their own columns."""
    network = train(docs.where(training_rows()), labels)
    return score(docs, network).where(F.col("score") < threshold).select("document.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones; ``held_out`` marks the rest."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    network = train(docs.where(training_rows()), labels)
    made = score(docs, network, ["doc_id"]).select("document.doc_id", "score")
    return made.select("doc_id", (~training_rows()).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
