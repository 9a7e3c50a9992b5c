"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint bit is set if it is set in over half of the hashes of a text's
word shingles, so similar texts differ in few of the 64 bits.  Two fingerprints
that differ in at most three bits agree in one of their four quarters, and
outside it in one of four parts of 12 bits.  So only fingerprints with 28 equal
bits are compared, and none is missed.

A group of such fingerprints is compared in tiles, with exclusive-or and bit
counts.  Tiles are cut by population count, and pairs of tiles whose counts
differ by more than three are skipped.  Groups that are too large for one task
are cut into tiles before they are dealt out.  Each comparison returns links
that hold its groups together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.graph import components
from logpulse.llm.tokens import NO_ID, bound_batches, text_groups
from logpulse.session import checkpoint_root

#: Most bits in which linked fingerprints differ; the groups below rest on it.
RADIUS = 3
SHINGLE_WORDS = 3
SEED = 42
#: Most fingerprints in one tile of a large group.
TILE = 2048
#: Side of the squares compared at once within a task.
SQUARE = 256


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text in UTF-8: ASCII letters in any case, shingles of ``size`` words, repeats included."""
    words = text.lower().split()
    shingles = map(b" ".join, zip(*[words[k:] for k in range(size)])) if len(words) >= size else [b" ".join(words)] * bool(words)
    total, ones = 0, np.zeros(64, np.int64)
    hashes = (xxhash.xxh64_intdigest(s, SEED) for s in shingles)
    while len(part := np.fromiter(islice(hashes, 100_000), np.uint64)):
        total += len(part)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_groups(batches):
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([fingerprint(t) for t in texts], pa.int64())], names=["id", "bits"])


def _groups(bits: Column) -> Column:
    """Numbers of the 16 groups of a fingerprint: a quarter and a part of what is left."""
    keys = []
    for quarter in range(4):
        turned = F.shiftrightunsigned(bits, 16 * quarter).bitwiseOR(F.shiftleft(bits, (64 - 16 * quarter) % 64))
        for part in range(4):
            rest = F.shiftrightunsigned(turned, 16 + 12 * part).bitwiseAND(F.lit(0xFFF))
            keys.append(F.lit((4 * quarter + part) << 28) + F.shiftleft(turned.bitwiseAND(F.lit(0xFFFF)), 12) + rest)
    return F.array(*keys)


def _joined(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets that ``a`` and ``b`` belong to; ``parent`` holds each member's smallest one."""
    while (apart := parent[a] != parent[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b]))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _compared(unit: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """For each row, the first row that it is connected with inside its unit; units lie together."""
    parent = np.arange(len(unit))
    first = np.flatnonzero(np.concatenate(([True], unit[1:] != unit[:-1]))) if len(unit) else parent
    last = np.append(first[1:], len(unit))
    # Small units side by side: each row with the next one of its unit, with the one after that, and so on.
    small = last - first <= SQUARE
    end = np.repeat(np.where(small, last, 0), last - first)
    step, rows = 1, np.arange(len(unit))
    while len(rows := rows[rows + step < end[rows]]):
        near = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]) <= RADIUS]
        parent = _joined(parent, near, near + step)
        step += 1
    for a, b in zip(first[~small], last[~small]):
        ones = np.bitwise_count(bits[a:b])
        order = np.argsort(ones, kind="stable")
        for i in range(0, b - a, SQUARE):
            left = order[i:i + SQUARE]
            for k in range(i, b - a, SQUARE):
                right = order[k:k + SQUARE]
                if int(ones[right[0]]) - int(ones[left[-1]]) > RADIUS:
                    break
                x, y = np.nonzero(np.bitwise_count(bits[a + left][:, None] ^ bits[a + right]) <= RADIUS)
                parent = _joined(parent, a + left[x], a + right[y])
    return parent


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between ids of the same unit; rows come sorted by unit, and a unit may span batches."""
    held = [np.zeros(0, np.int64)] * 3

    def linked(unit, ids, bits):
        parent = _compared(unit, bits.view(np.uint64))
        child = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.RecordBatch.from_arrays([pa.array(ids[parent[child]]), pa.array(ids[child])], names=["a", "b"])

    for batch in batches:
        held = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns)]
        whole = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
        yield linked(*[h[:whole] for h in held])
        held = [h[whole:] for h in held]
    yield linked(*held)


def _units(classes: DataFrame) -> DataFrame:
    """``unit, id, bits``: fingerprints that have to be compared share a unit of bounded size."""
    placed = classes.select("id", "bits", F.bit_count("bits").alias("ones"), F.explode(_groups(F.col("bits"))).alias("group")).repartition("group")
    counts = placed.groupBy("group", "ones").agg(F.count("*").alias("size"))
    totals = counts.groupBy("group").agg(F.sum("size").alias("total")).where("total > 1").checkpoint()
    small = placed.join(totals.where(F.col("total") <= TILE).select("group"), "group").select(F.col("group").alias("unit"), "id", "bits")
    # Large groups: tiles of equal population count, and a unit for each two tiles that may hold links.
    tiles = counts.join(totals.where(F.col("total") > TILE), "group").withColumn("tiles", F.ceil(F.col("size") / TILE)).select(
        "group", "ones", "tiles", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")).checkpoint()
    other = tiles.select("group", F.col("ones").alias("ones2"), F.col("tile").alias("tile2"))
    pairs = tiles.join(other, "group").where(
        (F.struct("ones", "tile") <= F.struct(F.col("ones2").alias("ones"), F.col("tile2").alias("tile"))) & (F.col("ones2") - F.col("ones") <= RADIUS))
    pairs = pairs.withColumn("unit", F.xxhash64("group", "ones", "tile", "ones2", "tile2"))
    ends = F.array_distinct(F.array(F.struct("ones", "tile"), F.struct(F.col("ones2").alias("ones"), F.col("tile2").alias("tile"))))
    meetings = pairs.select("unit", "group", F.inline(ends))
    dealt = placed.join(tiles.select("group", "ones", "tiles").distinct(), ["group", "ones"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
    return small.unionByName(dealt.join(meetings, ["group", "ones", "tile"]).select("unit", "id", "bits"))


def similar_fingerprints(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` has 16 hexadecimal digits; texts without words have zeros
    and are linked like any other.  ``component_id`` is the smallest id
    reachable over fingerprints that differ in at most three bits.  Rows that
    repeat a ``doc_id`` each get a row, and links of any of them hold for that
    id.  A missing id counts as the smallest and comes back missing.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    bound_batches(spark)
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"), "text")
    rows = texts.mapInArrow(_fingerprints, "id long, bits long").checkpoint()
    # Equal fingerprints are one class, known by its smallest id.
    classes = rows.groupBy("bits").agg(F.min("id").alias("id")).checkpoint()
    units = _units(classes).repartition("unit").sortWithinPartitions("unit").select("unit", "id", "bits")
    links = units.mapInArrow(_links, "a long, b long").distinct()

    rows = rows.join(classes.withColumnRenamed("id", "first"), "bits")
    twice = rows.groupBy("id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a <> b")
    links = links.union(twice.select("a", "b")).union(twice.select("a", "id"))
    found = rows.join(components(links), F.col("first") == F.col("node"), "left")
    back = lambda c: F.nullif(c, F.lit(NO_ID))
    return found.select(back(F.col("id")).alias("doc_id"), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        back(F.coalesce("component", "first")).alias("component_id"))
