"""What the corpus operators share: carried and repeated rows, words and texts."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A-Z become a-z; every other ASCII character that is no digit or letter becomes a space.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)

#: Rows of ids that may be broadcast; beyond that, an ordinary join takes over.
BROADCAST_ROWS = 1_000_000
#: Repeats of a row that are made at once.
BLOCK = 4096


def column(name: str):
    """A top-level column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def carried(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """``document``: a struct of the columns to keep (all by default), and ``text``.

    Operators add their results beside ``document``, so no input column can
    clash with a result column, whatever its name.
    """
    names = docs.columns if keep is None else keep
    return docs.select(
        F.struct(*[column(n).alias(n) for n in names]).alias("document"),
        column("text").cast("string").alias("text"),
    )


def bounded(ids: DataFrame) -> DataFrame:
    """Hint a broadcast of a stored table of ids if it has few enough rows."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def repeat_rows(rows: DataFrame, times: str, place: str) -> DataFrame:
    """Each row as often as its column ``times`` says, numbered from 1 in ``place``; blocks keep the arrays short."""
    last = F.col(times).cast("long")
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((last - 1) / BLOCK))).alias("_block")
    first = F.col("_block") * BLOCK
    number = F.explode(F.sequence(first + 1, F.least(first + BLOCK, last))).alias(place)
    return rows.where(last > 0).select("*", block).select("*", number).drop("_block")


def texts(batch: pa.RecordBatch) -> list[bytes]:
    """The UTF-8 texts of an Arrow batch; a null text is empty."""
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII digits, letters and all non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()
