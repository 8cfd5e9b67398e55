"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

1. Words are counted in each task first, then over all documents.
2. All beginnings of words are the nodes of a trie, and all ends the nodes of a
   second trie over the reversed words.  Every node gets a number.
3. A word that skips one of its positions is a pair of numbers: the node before
   the position and the node after it.  Two words with one pair differ by a
   replaced letter there.  A whole word cut at a position is such a pair as well;
   where it equals a skipping word's pair, that word has one letter more.

So an ordinary equality on pairs of integers finds exactly the near words.  At most
one word per letter of the alphabet, and one whole word, can share a pair: no group
grows with the data, and no pairs of words are listed.  Each word takes from a group
its number of near words and the most frequent of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revertex.llm.rows import column
from revertex.session import cut_lineage

#: Latin letters, the multiplication and division signs among them; A-Z are in lower case by then.
WORD = re.compile("[a-zÀ-ÿ]+")
#: Code points and occurrences that a word has at least.
SHORTEST, OCCURRENCES = 6, 5
#: The form of a word has at least so many times its occurrences.
MORE_FREQUENT = 5
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000


def lower_ascii(text: str) -> str:
    """The text with A-Z, and no other letter, in lower case."""
    return text.lower() if text.isascii() else text.encode().lower().decode()


def word_counts(docs: DataFrame, shortest: int = SHORTEST, occurrences: int = OCCURRENCES) -> DataFrame:
    """``word`` and ``n`` of every word that is long and frequent enough."""

    def rows(counts: Counter) -> pa.RecordBatch:
        some = {w: n for w, n in counts.items() if len(w) >= shortest}
        return pa.RecordBatch.from_arrays([pa.array(some, pa.string()), pa.array(some.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for b in batches:
            for text in b.column("text"):
                counts.update(WORD.findall(lower_ascii(text.as_py() or "")))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    texts = docs.select(column("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def trie_cuts(words: DataFrame) -> DataFrame:
    """The nodes around every position of every word, in a row each.

    Returns ``own`` (-n and the word's ``id``), ``head`` (the node of the letters before
    the position), ``tail`` (of those from it on), ``after`` (of those beyond it, null at
    the word's end), and ``first``: whether the letter there differs from the one before.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k in range(0, b.num_rows, 1000):
                some, at, made, first = b.slice(k, 1000), [], [], []
                words = some.column("word").to_pylist()
                for word in words:
                    for side, letters in (b"head", word), (b"tail", word[::-1]):
                        path = xxhash.xxh3_128(side)
                        nodes = [path.digest()]
                        for c in letters:
                            path.update(c.encode())
                            nodes.append(path.digest())
                        made += nodes if side == b"head" else nodes[::-1]
                    at += range(2 * len(word) + 2)
                    first += [True, *map(str.__ne__, word, word[1:]), *[False] * (len(word) + 2)]
                each = np.repeat(np.arange(len(words)), [2 * len(w) + 2 for w in words])
                yield pa.RecordBatch.from_arrays(
                    [some.column("own").take(pa.array(each)), pa.array(at, pa.int32()), pa.array(made, pa.binary()), pa.array(first)],
                    names=["own", "at", "node", "first"],
                )

    own = F.struct((-F.col("n")).alias("less"), "id").alias("own")
    steps = cut_lineage(words.select(own, "word").mapInArrow(run, "own struct<less: long, id: long>, at int, node binary, first boolean"))
    # A stored table gives a repeated task the numbers of the first run.
    numbered = cut_lineage(steps.select("node").distinct().withColumn("number", F.monotonically_increasing_id()))
    path = F.array_sort(F.collect_list(F.struct("at", "number", "first")))
    half = (F.size("path") / 2).cast("int")
    heads, tails, after = F.slice("path", F.lit(1), half), F.slice("path", half + 1, half), F.slice("path", half + 2, half)
    around = F.arrays_zip(heads.alias("head"), tails.alias("tail"), after.alias("after"))
    cuts = steps.join(numbered, "node").groupBy("own").agg(path.alias("path")).select("own", F.explode(around).alias("cut"))
    return cuts.select(
        "own", F.col("cut.head.number").alias("head"), F.col("cut.tail.number").alias("tail"),
        F.col("cut.after.number").alias("after"), F.col("cut.head.first").alias("first"),
    )


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near``, and ``best``: -n and ``id`` of its most frequent near word.

    ``words`` holds each ``word`` once, with its ``n`` and an ``id``.  Of equally frequent
    near words, that of the smallest ``id`` is the best.  Words without near words are left out.
    """
    cuts = cut_lineage(trie_cuts(words))
    whole = cuts.select("head", "tail", F.col("own").alias("whole"), F.lit(None).alias("skipping"))
    # Leaving out any letter of a run like "ss" gives the same word, so only the run's first one counts for that.
    skipping = cuts.where("after is not null").select("head", F.col("after").alias("tail"), F.lit(None), F.struct("own", "first"))
    groups = whole.unionAll(skipping).groupBy("head", "tail").agg(
        F.max("whole").alias("shorter"), F.array_sort(F.collect_list("skipping")).alias("skipping")
    )
    groups = groups.where((F.size("skipping") > 1) | (F.col("shorter").isNotNull() & (F.size("skipping") > 0)))
    longer = F.filter("skipping", lambda s: s["first"])

    def of_member(s):
        joined = s["first"] & F.col("shorter").isNotNull()
        other = F.when(F.col("skipping")[0]["own"] == s["own"], F.get("skipping", F.lit(1))["own"]).otherwise(F.col("skipping")[0]["own"])
        return F.struct(
            s["own"]["id"].alias("id"), (F.size("skipping") - 1 + joined.cast("int")).cast("long").alias("n_near"),
            F.least(other, F.when(joined, F.col("shorter"))).alias("best"),
        )

    members = groups.select(F.inline(F.transform("skipping", of_member)))
    shorter = groups.where(F.col("shorter").isNotNull()).select(
        "shorter.id", F.size(longer).cast("long").alias("n_near"), F.get(longer, F.lit(0))["own"].alias("best")
    )
    found = members.unionAll(shorter).where("n_near > 0")
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain, for a table of ``word`` and ``form``.

    Each pass doubles the steps taken.  Occurrences rise along a chain by a factor, so chains are short.
    """
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        beyond = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = cut_lineage(reached.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        reached = stepped.select("word", "root")
        if stepped.where("next is not null").isEmpty():
            return reached


def spelling_variants(
    docs: DataFrame, shortest: int = SHORTEST, occurrences: int = OCCURRENCES, more_frequent: float = MORE_FREQUENT
) -> DataFrame:
    """One row per word of ``docs`` with its near words and the form it probably is a variant of.

    Returns ``word``, ``form`` (the most frequent near word, if it has at least
    ``more_frequent`` times the occurrences; else null), ``root`` (the last word on the
    way from form to form), ``n`` (occurrences), ``n_near`` and ``form_n``.

    Null and empty texts have no words.  Repeated rows count each time.  A table
    without words, or an empty one, gives an empty one.
    """
    # Numbered in code-point order, so that smaller numbers settle ties.
    counted = word_counts(docs, shortest, occurrences).orderBy("word")
    words = cut_lineage(counted.withColumn("id", F.monotonically_increasing_id()))
    near = near_words(words).withColumn("best_id", F.col("best.id"))
    names = words.select(F.col("id").alias("best_id"), F.col("word").alias("best_word"), F.col("n").alias("best_n"))
    is_form = F.col("best_n") >= F.col("n") * more_frequent
    known = cut_lineage(
        words.join(near.join(names, "best_id"), "id", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best_word")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"),
        )
    )
    roots = last_forms(known.where("form is not null").select("word", "form"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
