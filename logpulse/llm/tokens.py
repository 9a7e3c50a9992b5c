"""Words of whole texts: column expressions, and vectorised hashes for Arrow batches.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  ``WordBatch`` hashes every word of a batch of
texts with a few numpy passes over the bytes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = b" \t\n\v\f\r"
#: Stands for a missing document id while documents are matched by id.
NO_ID = -(2**63)
#: Texts are hashed in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 1_000_000

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[list(SPACES)] = 0
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def whole_row(df: DataFrame, without: tuple[str, ...] = ()) -> Column:
    """All columns as one struct, ``_row``, so that working columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in without]).alias("_row")


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 8 MB at most, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none.

    Plain replacements and a split at one character take half the time of a
    split at a pattern.
    """
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_characters(text: Column, characters: str) -> Column:
    """How many of these ASCII characters a text has."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return (F.octet_length(text) - F.octet_length(rest)).cast("long")


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed once per row.

    A generator keeps the optimizer from copying the expressions into each
    place that uses them, which matters for arrays read inside lambdas.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class WordBatch:
    """Hashes of all words of several texts.

    ``hashes[first[i]:first[i + 1]]`` are the words of text ``i`` in order.
    With ``fold_case``, ASCII capitals count as small letters.
    """

    def __init__(self, texts: list[bytes], fold_case: bool = False):
        codes = _BYTE_CODES
        if fold_case:
            codes = codes.copy()
            codes[65:91] = codes[97:123]
        data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
        lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        space = _IS_SPACE[data]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        begins = np.concatenate(([1], 1 + np.cumsum(lengths)))
        self.first = np.searchsorted(starts, begins)
        if not len(starts):
            self.hashes = np.zeros(0, np.uint64)
            return
        spans = np.diff(np.concatenate((starts, [len(data)])))
        place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
        # Positions past a word hold separators only, whose code is 0.
        powers = np.multiply.accumulate(np.full(int(spans.max()), _STEP, np.uint64))
        values = codes[data[starts[0]:]] * powers[place]
        self.hashes = mix(np.add.reduceat(values, starts - starts[0]))

    def grams(self, size: int) -> np.ndarray:
        """Rabin-Karp hash of the ``size`` words from each word on.

        Only positions with ``size`` words left in their text are meaningful.
        """
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        total = self.hashes[:n].copy()
        for k in range(1, size):
            total *= _STEP
            total += self.hashes[k:k + n]
        return mix(total)


def text_groups(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into groups of rows with their texts as UTF-8 bytes (null: empty)."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]) if len(texts) else []
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > GROUP_BYTES:
                yield batch.slice(start, i - start), [t or b"" for t in texts.slice(start, i - start).to_pylist()]
                start, total = i, 0
            total += int(size)
        if start < len(texts):
            yield batch.slice(start), [t or b"" for t in texts.slice(start).to_pylist()]
