"""Near-duplicate documents by MinHash, with odd sketches to pick the pairs worth checking.

1. Each text becomes its set of word shingles, a digest of that set, 400
   MinHash values, and an odd sketch: the values are folded into a bitmap in
   which each flips one bit, so that the population count of two bitmaps'
   XOR tells how many values differ.  High similarities differ in few values,
   where that count is most precise.  The shingles themselves are folded into
   a second bitmap: a shingle that only one text has flips one bit, so the XOR
   count never exceeds the number of differing shingles, and rules a pair out
   for certain.
2. Documents with equal sets are one class from then on, however many there
   are.
3. Classes that share a band of MinHash values are candidates.  A band's
   classes are first compared with its smallest one only; classes linked by
   that are one component and need no further comparison, so a group of
   near copies never turns into all its pairs.  What is still apart is
   compared with one more class of each band, another one in each, again and
   again while many candidates are left.  Only what stays apart then is
   compared within its bands.
4. Candidates whose sketches allow the wanted similarity are confirmed on the
   full shingle sets; confirmed links form the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.graph import components
from logpulse.llm.tokens import NO_ID, WordBatch, bound_batches, mix, text_groups
from logpulse.session import checkpoint_root

#: 50 bands of 8 values: a pair of similarity 0.85 shares none in one case of eight million.
BANDS, ROWS = 50, 8
#: Bands and sketch are made of the same values.
VALUES = 400
SKETCH_BITS = 1024
WORDS = SKETCH_BITS // 64
#: Standard errors by which a sketch may fall short of the wanted similarity.
MARGIN = 5.5

_draw = np.random.Generator(np.random.PCG64(7))
_FACTORS = _draw.integers(0, 2**31, (VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _draw.integers(0, 2**32, (VALUES, 1), dtype=np.uint32)
_SALTS = mix(np.arange(1, VALUES + 1, dtype=np.uint64))


def _shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    batch = WordBatch(texts, fold_case=True)
    grams = batch.grams(size)
    for a, b in zip(batch.first[:-1], batch.first[1:]):
        if b - a >= size:
            yield np.unique(grams[a:b - size + 1])
        elif b > a:
            short = np.array([b - a], np.uint64)
            for k in range(a, b):
                short = mix(short * np.uint64(31) + batch.hashes[k:k + 1])
            yield short
        else:
            yield batch.hashes[:0]


def _minima(shingles: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [((low[k:k + 1024] ^ _MASKS) * _FACTORS).min(axis=1) for k in range(0, len(low), 1024)]
    return reduce(np.minimum, parts)


def _parity(places: np.ndarray, rows: int) -> np.ndarray:
    """Bitmaps of ``rows`` sets, whose members' places are numbered through all bitmaps."""
    odd = np.bincount(places, minlength=rows * SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd.reshape(-1, SKETCH_BITS), axis=1).view(np.int64)


def _signatures(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            counts, digests, minima, parities = [], [], [], []
            for shingles in _shingle_sets(texts, size):
                counts.append(len(shingles))
                with np.errstate(over="ignore"):
                    digests.append((int(shingles.sum(dtype=np.uint64)), int(mix(shingles).sum(dtype=np.uint64))))
                minima.append(_minima(shingles) if len(shingles) else np.zeros(VALUES, np.uint32))
                parities.append(_parity((mix(shingles) % np.uint64(SKETCH_BITS)).astype(np.int64), 1))
            values = mix(np.array(minima, np.uint64).reshape(-1, VALUES) + _SALTS)
            bands = values[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).sum(axis=2, dtype=np.uint64).view(np.int64)
            places = (values % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(values))[:, None] * SKETCH_BITS
            sketch = np.hstack([_parity(places.ravel(), len(values)), np.vstack([np.empty((0, WORDS), np.int64), *parities])])
            flat = lambda x, width: pa.ListArray.from_arrays(np.arange(0, len(x) * width + 1, width, np.int32), x.ravel())
            digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(counts, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                 flat(bands, BANDS), flat(sketch, 2 * WORDS)],
                names=["id", "text_key", "n_shingles", "digest", "digest2", "bands", "sketch"])

    return run


def _sets(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            sets = [s.view(np.int64) for s in _shingle_sets(texts, size)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["class", "shingles"])

    return run


def _most_bits(similarity: float) -> int:
    """The population count up to which two sketches may have that similarity."""
    k, n = VALUES, SKETCH_BITS
    flips = 2 * k * (1 - similarity)
    even = (1 - 2 / n) ** flips  # how far a bit's parity is from a coin toss
    odd = n * (1 - even) / 2
    sampling = 4 * k * similarity * (1 - similarity) * even ** 2
    folding = odd * (1 - odd / n) - flips * even ** 2
    return round(odd + MARGIN * (sampling + folding) ** 0.5)


def _maybe_similar(percent: int) -> Column:
    """Whether the sketches ``_a`` and ``_b`` of sets of ``_na`` and ``_nb`` shingles allow that similarity."""
    values, shingles = (
        sum((F.bit_count(F.col("_a")[i].bitwiseXOR(F.col("_b")[i])) for i in range(k, k + WORDS)), F.lit(0)) for k in (0, WORDS))
    return ((100 + percent) * shingles <= (100 - percent) * (F.col("_na") + F.col("_nb"))) & (values <= _most_bits(percent / 100))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes whose full sets have the wanted similarity."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * (F.size("_a") + F.size("_b") - common)).select("a", "b")


def near_duplicates(documents: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``shingle_words``-word shingles
    (ASCII letters in any case) overlap by ``percent`` of the union.
    ``component_id`` is the smallest id reachable over links and ``kept``
    marks the one that bears it.  A text of fewer words is one shingle; a
    null or blank one has none and is linked with nothing.  Rows that repeat
    a ``doc_id`` each get a row, and links of any of them hold for that id.  A
    missing id counts as the smallest and comes back missing.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    bound_batches(spark)
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"), F.xxhash64("text").alias("text_key"), "text")
    signed = texts.mapInArrow(
        _signatures(shingle_words),
        "id long, text_key long, n_shingles long, digest long, digest2 long, bands array<long>, sketch array<long>").checkpoint()
    digest = ["digest", "digest2", "n_shingles"]
    # A class is known by its first document; equal sets have equal bands and sketches.
    classes = signed.where("n_shingles > 0").groupBy(*digest).agg(
        F.min(F.struct("id", "text_key")).alias("first"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch"))
    classes = classes.select(*digest, "first.id", "first.text_key", F.xxhash64("first.id", *digest).alias("class"), "bands", "sketch").checkpoint()
    banded = classes.select("class", F.explode("bands").alias("bucket")).repartition("bucket")
    shared = banded.groupBy("bucket").agg(F.min("class").alias("leader"), F.max("class").alias("other")).where("leader <> other")
    members = banded.join(shared.select("bucket", "leader"), "bucket").checkpoint()
    sketches = classes.select("class", "n_shingles", "sketch").join(members.select("class").distinct(), "class").checkpoint()

    def near(pairs: DataFrame) -> DataFrame:
        left = sketches.select(F.col("class").alias("a"), F.col("sketch").alias("_a"), F.col("n_shingles").alias("_na"))
        right = sketches.select(F.col("class").alias("b"), F.col("sketch").alias("_b"), F.col("n_shingles").alias("_nb"))
        return pairs.join(left, "a").join(right, "b").where(_maybe_similar(percent)).select("a", "b")

    # Similar classes meet their leader in several buckets; the rest are compared below.
    led = near(members.where("leader <> class").groupBy(F.col("leader").alias("a"), F.col("class").alias("b"))
               .count().where("count >= 3").select("a", "b")).checkpoint()
    # The few classes that share a bucket are found first, so texts are moved once at most.
    wanted = classes.select("id", "text_key", "class").join(sketches.select("class"), "class")
    sets = texts.join(wanted, ["id", "text_key"]).dropDuplicates(["class"]).select("class", "text").mapInArrow(_sets(shingle_words), "class long, shingles array<long>").checkpoint()
    links = _confirmed(led, sets, percent).checkpoint()

    def apart(links: DataFrame) -> DataFrame:
        """Members of the buckets whose classes are not all connected."""
        joined = components(links).withColumnRenamed("node", "class")
        placed = members.join(joined, "class", "left").select("bucket", "class", F.coalesce("component", "class").alias("component"))
        several = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
        return placed.join(several.select("bucket"), "bucket").checkpoint()

    def comparisons(placed: DataFrame) -> int:
        """How many pairs of classes share a bucket but no component, counted in each bucket."""
        sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("size")).groupBy("bucket").agg(
            F.sum("size").alias("all"), F.sum(F.col("size") * F.col("size")).alias("within"))
        return sizes.agg(F.sum((F.col("all") * F.col("all") - F.col("within")) / 2)).first()[0] or 0

    # The smallest class leads all its buckets; now each bucket draws a leader of its own, until none
    # finds a link, or the candidates left to expect are no more than the rows at hand.
    placed, turn, more, few = apart(links), 0, True, members.count()
    while more and (left := comparisons(placed)) > few:
        turn += 1
        turns = placed.withColumn("turn", F.xxhash64("class", "bucket", F.lit(turn)))
        leaders = turns.groupBy("bucket").agg(F.min_by(F.struct("class", "component"), "turn").alias("leader"))
        drawn = placed.join(leaders, "bucket").where("component <> leader.component").select(
            F.least("leader.class", "class").alias("a"), F.greatest("leader.class", "class").alias("b")).checkpoint()
        alike = near(drawn.distinct()).checkpoint()
        confirmed = _confirmed(alike, sets, percent).checkpoint()
        more = not confirmed.isEmpty() and alike.count() * left > few * drawn.count()
        links = links.union(confirmed)
        placed = apart(links)

    # Compare what is left across components.
    placed = placed.join(sketches, "class")
    left = placed.select("bucket", F.col("class").alias("a"), F.col("component").alias("_ca"), F.col("sketch").alias("_a"),
                         F.col("n_shingles").alias("_na"))
    right = placed.select(F.col("bucket").alias("_bucket"), F.col("class").alias("b"), F.col("component").alias("_cb"), F.col("sketch").alias("_b"),
                          F.col("n_shingles").alias("_nb"))
    rest = left.join(right, (F.col("bucket") == F.col("_bucket")) & (F.col("a") < F.col("b")) & (F.col("_ca") != F.col("_cb"))
                     & _maybe_similar(percent))
    # A pair comes up in each bucket that it shares.
    links = links.union(_confirmed(rest.select("a", "b").distinct(), sets, percent)).checkpoint()

    # Back to documents: every copy is linked with the first of its class.
    of_class = classes.select("class", F.col("id").alias("first"))
    ends = links.join(of_class.withColumnsRenamed({"class": "a", "first": "u"}), "a").join(
        of_class.withColumnsRenamed({"class": "b", "first": "v"}), "b").select("u", "v")
    rows = signed.select("id", "n_shingles", "digest", "digest2").join(classes.select(*digest, F.col("id").alias("first")), digest, "left")
    twice = rows.groupBy("id").agg(F.min("first").alias("u"), F.max("first").alias("v")).where("u <> v")
    ends = ends.union(twice.select("u", "v")).union(twice.select("id", "u").where("id <> u"))
    reached = components(ends)
    found = rows.withColumn("first", F.coalesce("first", "id")).join(reached, F.col("first") == F.col("node"), "left")
    component = F.coalesce("component", "first")
    back = lambda c: F.nullif(c, F.lit(NO_ID))
    return found.select(back(F.col("id")).alias("doc_id"), "n_shingles", back(component).alias("component_id"), (F.col("id") == component).alias("kept"))
