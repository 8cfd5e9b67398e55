"""Language identification from character n-grams.

A text is a bag of hashed n-grams of one to three characters, weighted by TF-IDF.
A sparse multinomial logistic regression maps it to a language.  It is trained
online by follow-the-regularised-leader with an elastic-net penalty (FTRL-Proximal),
and a temperature, fitted on rows kept out of the training, calibrates its
probabilities.

Document frequencies are counted over all labelled rows.  The classifier is
fitted on a sample of bounded size.  Every whole text is scored where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revertex.llm.rows import carried

BUCKETS = 1 << 16
#: Characters that are hashed at once; longer texts are cut, without losing an n-gram.
PIECE = 1 << 20
#: Labelled texts that the classifier is fitted on, at most (in expectation), shared equally by the languages.
SAMPLE_ROWS = 4_000
#: UTF-8 bytes of that sample, at most (in expectation).
SAMPLE_BYTES = 16_000_000
UNKNOWN = "und"


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of texts, a bounded piece at a time.

    Yields the numbers of the texts in the piece, where each begins, and an array
    of three rows: the buckets of the n-grams of length 1, 2 and 3 at each place.
    A text ends with two zero characters, so that its last letters count as such.
    """
    part: list[str] = []
    owner: list[int] = []
    held = 0
    for k, text in enumerate(texts):
        text = text.lower()
        for start in range(0, len(text), PIECE):
            own = min(PIECE, len(text) - start)  # n-grams that begin here; the last two reach beyond
            part.append(text[start : start + own + 2].ljust(own + 2, "\0"))
            owner.append(k)
            held += len(part[-1])
            if held >= PIECE:
                yield _hashed(part, owner)
                part, owner, held = [], [], 0
    if part:
        yield _hashed(part, owner)


def _hashed(part: list[str], owner: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(p) for p in part])
    ends = np.cumsum(lengths)
    real = np.ones(len(codes), bool)
    real[ends - 1] = real[ends - 2] = False
    one = codes * np.uint32(2654435761)
    two = (one[:-1] ^ np.uint32(0x9E3779B9)) + codes[1:] * np.uint32(2246822519)
    three = (two[:-1] ^ np.uint32(0x85EBCA6B)) * np.uint32(3) + codes[2:] * np.uint32(3266489917)
    grams = np.stack([h[: len(codes) - 2][real[:-2]] for h in (one, two, three)])
    grams ^= grams >> np.uint32(15)
    grams *= np.uint32(0x2C1B3C6D)
    return np.array(owner), np.cumsum(lengths - 2) - (lengths - 2), (grams >> np.uint32(16)).astype(np.int32)


def document_frequencies(labelled: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts, and for each bucket how many of all the texts hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS, np.int64), 0
        for b in batches:
            for text in b.column("text").to_pylist():
                seen = np.zeros(BUCKETS, bool)
                for _, _, grams in ngrams([text]):
                    seen[grams.ravel()] = True
                total += seen
                n += 1
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(some, -1)), pa.array(np.append(total[some], n))], names=["bucket", "n"]
        )

    found = labelled.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequencies = np.zeros(BUCKETS + 1, np.int64)
    for r in found.collect():  # at most BUCKETS + 1 rows
        frequencies[r.bucket] = r.n
    return int(frequencies[-1]), frequencies[:-1]


def training_sample(labelled: DataFrame, rows: int = SAMPLE_ROWS, size: int = SAMPLE_BYTES) -> list[tuple[str, str]]:
    """``(lang, text)`` of a bounded sample, drawn by the hash of the text, in an order that reruns repeat."""
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).collect()
    rate = {r.lang: min(1.0, rows / len(counts) / r.n, size / len(counts) / max(1, r["bytes"])) for r in counts}
    if not rate:
        return []
    draw = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 30)) / float(1 << 30)
    rates = labelled.sparkSession.createDataFrame([*rate.items()], "lang string, rate double")
    drawn = labelled.join(F.broadcast(rates), "lang").where(draw < F.col("rate")).select("lang", "text", draw.alias("draw"))
    return [(r.lang, r.text) for r in sorted(drawn.collect(), key=lambda r: (r.draw, r.lang))]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """Weights per bucket and language, with the IDF and the temperature worked in."""

    langs: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """A row per text and a column per language; a text's n-grams count by their share in it."""
        logits = np.zeros((len(texts), len(self.langs)))
        for owner, first, grams in ngrams(texts):
            total = self.weights[grams[0]]
            total += self.weights[grams[1]]
            total += self.weights[grams[2]]
            np.add.at(logits, owner, np.add.reduceat(total, first, axis=0, dtype=np.float64))
        lengths = np.array([max(1, len(t.lower())) for t in texts])
        return softmax(logits / lengths[:, None] + self.bias)


def fit(
    sample: list[tuple[str, str]],
    idf: np.ndarray,
    epochs: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.002,
    scale: float = 8.0,
) -> LanguageModel:
    """FTRL-Proximal on four fifths of the sample; the temperature is fitted on the rest."""
    langs = sorted({lang for lang, _ in sample})
    z, n = np.zeros((BUCKETS + 1, len(langs))), np.zeros((BUCKETS + 1, len(langs)))

    def weights(rows) -> np.ndarray:
        shrunk = np.sign(z[rows]) * np.maximum(0, np.abs(z[rows]) - l1)
        return -shrunk / ((beta + np.sqrt(n[rows])) / alpha + l2)

    rows = []
    for lang, text in sample:
        grams = np.concatenate([g.ravel() for _, _, g in ngrams([text])] or [np.empty(0, np.int32)])
        bucket, count = np.unique(grams, return_counts=True)
        value = count * idf[bucket] * (scale / max(1, len(text.lower())))
        rows.append((langs.index(lang), np.append(bucket, BUCKETS), np.append(value, 1.0)))
    held = rows[::5] if len(rows) >= 50 else []
    for _ in range(epochs):
        for k, (label, bucket, value) in enumerate(rows):
            if held and k % 5 == 0:
                continue
            w = weights(bucket)
            p = softmax(value @ w)
            p[label] -= 1
            g = value[:, None] * p
            step = (np.sqrt(n[bucket] + g * g) - np.sqrt(n[bucket])) / alpha
            z[bucket] += g - step * w
            n[bucket] += g * g
    w = weights(slice(None))
    temperature = 1.0
    if held:
        logits = np.array([value @ w[bucket] for _, bucket, value in held])
        truth = [label for label, _, _ in held]
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        temperature = min(np.geomspace(0.1, 10, 81), key=loss)
    return LanguageModel(langs, (w[:-1] * idf[:, None] * scale / temperature).astype(np.float32), w[-1] / temperature)


def train(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """A model from ``text`` and ``lang``, or None where no row has both."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sample = training_sample(labelled, rows)
    if not sample:
        return None
    total, frequencies = document_frequencies(labelled)
    return fit(sample, np.log((1 + total) / (1 + frequencies)) + 1)


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """``document`` (the kept columns), ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text without a model.  Whole texts are scored, whatever their length.
    """
    rows = carried(docs, keep)
    if model is None:
        return rows.select("document", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = rows.select("document", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column("text").to_pylist()
            p = sent.value.probabilities([t or "" for t in texts])
            best = p.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("document"),
                    pa.array([UNKNOWN if t is None else sent.value.langs[k] for t, k in zip(texts, best)], pa.string()),
                    pa.array([0.0 if t is None else float(x[k]) for t, k, x in zip(texts, best, p)], pa.float64()),
                ],
                names=["document", "lang_pred", "score"],
            )

    return rows.mapInArrow(score, rows.select("document", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the model has not seen.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    made = identify(docs, train(docs.where(~held_out)), ["doc_id"])
    return made.select("document.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
