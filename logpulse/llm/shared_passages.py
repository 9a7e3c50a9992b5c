"""Passages that several documents share, by a sparse suffix array.

A passage is shared where a window of ``least_words`` words stands in two
documents.  The suffixes of all words would be many times the text, so only those
at minimisers are kept: the word with the smallest hash of its next ``GRAM`` words
in each window.  Equal windows have the same minimiser, about one word in twenty
is one.  The windows that it stands for make up its context.

1. Minimisers whose ``GRAM`` words stand in one document only are dropped.  Where
   these words have the same context everywhere, all of it is shared.
2. Of the others, each different context is taken from one text, so copies cost
   nothing.  Spark sorts these suffixes; neighbours tell how many words they have in
   common.  Sorted by the words to the left as well, two suffixes share a window if
   they are in one run of both orders.
3. Words with more than ``MOST`` contexts, such as a line in every document, don't
   fit one task.  Their windows meet by hash instead, each window on its own.
4. All matches around one minimiser overlap, so the outermost ones give its span.
   Overlapping spans of a document merge into maximal passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.tokens import NO_ID, WordBatch, bound_batches, mix, text_groups
from logpulse.session import checkpoint_root

GRAM = 8
#: Suffixes with the same first words that one task compares at most.
MOST = 20_000

MARKS = "_id long, _key long, place array<int>, before array<int>, after array<int>, gram array<long>, context array<long>"
SUFFIXES = "gram long, context long, low long, high long, right binary, left binary"
SUFFIXES_ARROW = pa.schema([("gram", pa.int64()), ("context", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("right", pa.binary()), ("left", pa.binary())])
MATCHES = "context long, before int, after int, low long, high long"
MATCHES_ARROW = pa.schema([("context", pa.int64()), ("before", pa.int32()), ("after", pa.int32()), ("low", pa.int64()), ("high", pa.int64())])


def _smallest(grams: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the first smallest value in each run of ``span`` values, and the first and last run each stands for."""
    windows = np.lib.stride_tricks.sliding_window_view(grams, span)
    chosen = np.concatenate([windows[k:k + 4096].argmin(axis=1) + np.arange(k, min(k + 4096, len(windows))) for k in range(0, len(windows), 4096)])
    kept, first = np.unique(chosen, return_index=True)
    last = np.append(first[1:], len(windows)) - 1
    # Where one word fills whole windows, every place is smallest; the ends and one in each window do.
    changes = np.concatenate(([0], np.cumsum(grams[1:] != grams[:-1])))
    flat = np.zeros(len(grams) + 2, bool)
    flat[1:len(windows) + 1] = changes[span - 1:] == changes[:len(windows)]
    needed = ~(flat[kept] & flat[kept + 1] & flat[kept + 2]) | (kept % span == 0)
    return kept[needed], first[needed], last[needed]


def _minimisers(least: int) -> Callable:
    """Minimisers: place, words before it and from it on in its context, hashes of its first words and of the context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            batch = WordBatch(texts)
            grams, windows = batch.grams(GRAM), batch.grams(least)
            sizes = np.diff(batch.first)
            found = [_smallest(grams[a:a + n - GRAM + 1], least - GRAM + 1) if n >= least else (np.zeros(0, np.int64),) * 3 for a, n in zip(batch.first, sizes)]
            ends = np.cumsum([0, *(len(x[0]) for x in found)]).astype(np.int32)
            place, first, last = (np.concatenate(x) for x in zip(*found))
            begin = np.repeat(batch.first[:-1], np.diff(ends))
            # Its first and last window make up the context of a place.
            shape = ((place - first) * least + place - last).astype(np.uint64)
            contexts = mix(windows[begin + first] + mix(windows[begin + last] + shape))
            lists = [place.astype(np.int32), (place - first).astype(np.int32), (last + least - place).astype(np.int32), grams[begin + place].view(np.int64), contexts.view(np.int64)]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *[pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in lists]],
                                             names=["_id", "_key", "place", "before", "after", "gram", "context"])

    return run


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each context from its place on, and those before it, nearest first; a blank ends each word."""
    for rows, texts in text_groups(batches):
        found = rows.column(1)
        marks, right, left = found.flatten(), [], []
        for text, places in zip(texts, found.to_pylist()):
            words = [w + b" " for w in text.split()]
            for x in places:
                place = x["place"]
                right.append(b"".join(words[place:place + x["after"]]))
                left.append(b"".join(words[place - x["before"]:place][::-1]))
        yield pa.RecordBatch.from_arrays([*[marks.field(x) for x in SUFFIXES_ARROW.names[:4]], pa.array(right, pa.binary()), pa.array(left, pa.binary())], schema=SUFFIXES_ARROW)


def _in_common(texts: list[bytes], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and how many first words it has in common with the text before it."""
    words, sizes = np.zeros((len(texts), most), np.uint64), np.zeros(len(texts), np.int64)
    for k in range(0, len(texts), 2000):
        batch = WordBatch(texts[k:k + 2000])
        sizes[k:k + 2000] = np.diff(batch.first)
        words[k:k + 2000][np.arange(most) < sizes[k:k + 2000, None]] = batch.hashes
    common = np.zeros(len(texts), np.int64)
    common[1:] = np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)
    return sizes, common


def _matches(suffixes: pa.Table, least: int) -> pa.RecordBatch:
    """How far the windows around each suffix reach that another document has too."""
    n = len(suffixes)
    gram, context, low, high = (suffixes.column(i).to_numpy() for i in range(4))
    right, left = (suffixes.column(i).to_pylist() for i in (4, 5))
    n_right, common_right = _in_common(right, least)
    common_right[1:][gram[1:] != gram[:-1]] = 0
    order = np.array(sorted(range(n), key=left.__getitem__))
    n_left, common_left = np.zeros(n, np.int64), np.zeros(n, np.int64)
    n_left[order], common_left = _in_common([left[i] for i in order], max(least - GRAM, 1))
    before, after, lowest, highest = np.full(n, -1), np.zeros(n, np.int64), high.copy(), np.full(n, np.iinfo(np.int64).max)
    run_left = np.zeros(n, np.int64)
    for k in range(least - GRAM + 1):  # the window that starts k words before the suffix
        run_left[order] = np.cumsum(common_left < k)
        runs = np.cumsum(common_right < least - k) * (n + 1) + run_left
        own = np.flatnonzero((n_left >= k) & (n_right >= least - k))
        if not len(own):
            continue
        own = own[np.argsort(runs[own], kind="stable")]
        begins = np.flatnonzero(np.concatenate(([True], np.diff(runs[own]) != 0)))
        sizes = np.diff(np.append(begins, len(own)))
        first, last = (np.repeat(f.reduceat(x[own], begins), sizes) for f, x in ((np.minimum, low), (np.maximum, high)))
        shared = first < last
        own, first, last = own[shared], first[shared], last[shared]
        before[own], after[own] = k, np.maximum(after[own], least - k)
        lowest[own], highest[own] = np.minimum(lowest[own], first), np.minimum(highest[own], last)
    found = before >= 0
    return pa.RecordBatch.from_arrays([pa.array(x[found], f.type) for x, f in zip(
        (context, before.astype(np.int32), after.astype(np.int32), lowest, highest), MATCHES_ARROW)], schema=MATCHES_ARROW)


def _compare(least: int) -> Callable:
    """Matches of sorted suffixes; those with the same first words are compared together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            grams = batch.column(0).to_numpy()
            begin = int(np.searchsorted(grams, grams[-1]))
            if begin or (kept and kept[0].column(0)[0].as_py() != grams[-1]):
                yield _matches(pa.Table.from_batches([*kept, batch.slice(0, begin)]), least)
                kept = []
            kept.append(batch.slice(begin))
        if kept:
            yield _matches(pa.Table.from_batches(kept), least)

    return run


def _windows(least: int) -> Callable:
    """For each place, the hashes of its windows that start 0, 1, 2... words before it; 0 where it has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            batch = WordBatch(texts)
            hashes = batch.grams(least).view(np.int64)
            marks, docs = rows.column(1).flatten(), np.repeat(np.arange(len(texts)), [len(x) for x in rows.column(1)])
            for k in range(0, len(docs), 20_000):
                own, doc = marks.slice(k, 20_000), docs[k:k + 20_000]
                place, before, after = (own.field(x).to_numpy()[:, None] for x in ("place", "before", "after"))
                steps = np.arange(least - GRAM + 1)
                starts, inside = batch.first[doc][:, None] + place - steps, (steps <= before) & (steps >= least - after)
                found = np.where(inside, hashes[np.clip(starts, 0, len(hashes) - 1)], 0)
                ends = np.arange(len(doc) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays([*[own.field(x) for x in ("context", "low", "high")], pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))],
                                                 names=["context", "low", "high", "windows"])

    return run


def shared_passages(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """Maximal passages of at least ``least_words`` words that another document has too.

    One row per passage: ``doc_id``, ``start_word`` (from 0), ``end_word``
    (exclusive) and ``other_doc_id``, another document that has at least
    ``least_words`` of its words in a row: the smallest id of all, or a larger
    one in the document with the smallest.  Words are compared as they are.
    Null, blank and shorter texts have no passages; repeated rows are one
    document, and rows of one ``doc_id`` are not compared with each other.  A
    missing id counts as the smallest.
    """
    if least_words < GRAM:
        raise ValueError(f"least_words must be at least {GRAM}")
    spark = documents.sparkSession
    checkpoint_root(spark)
    bound_batches(spark)
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("_id"), F.xxhash64("text").alias("_key"), "text")
    marks = texts.mapInArrow(_minimisers(least_words), MARKS).checkpoint()
    marks = marks.select("_id", "_key", F.inline(F.arrays_zip("place", "before", "after", "gram", "context")))
    repeated = marks.groupBy("gram").agg(F.min("_id").alias("low"), F.max("_id").alias("high"), (F.min("context") != F.max("context")).alias("differs")).where("low <> high")
    places = marks.join(repeated.select("gram", "differs"), "gram").checkpoint()

    same = places.where("not differs").groupBy("context").agg(
        F.min("before").alias("before"), F.min("after").alias("after"), F.min("_id").alias("low"), F.max("_id").alias("high"))
    contexts = places.where("differs").groupBy("context").agg(
        F.min("gram").alias("gram"), F.min("_id").alias("low"), F.max("_id").alias("high"), F.min(F.struct("_id", "_key", "place", "before", "after")).alias("at")).checkpoint()
    frequent = F.broadcast(contexts.groupBy("gram").count().where(F.col("count") > MOST).select("gram"))

    def with_texts(some: DataFrame) -> DataFrame:
        marks = some.groupBy("at._id", "at._key").agg(F.collect_list(F.struct("at.place", "at.before", "at.after", "gram", "context", "low", "high")).alias("marks"))
        return texts.join(marks, ["_id", "_key"]).dropDuplicates(["_id", "_key"]).select("text", "marks")

    suffixes = with_texts(contexts.join(frequent, "gram", "left_anti")).mapInArrow(_suffixes, SUFFIXES)
    neighbours = suffixes.repartition("gram").sortWithinPartitions("gram", "right").mapInArrow(_compare(least_words), MATCHES)

    around = with_texts(contexts.join(frequent, "gram", "left_semi")).mapInArrow(
        _windows(least_words), "context long, low long, high long, windows array<long>").select(
        "context", "low", "high", F.posexplode("windows").alias("before", "window")).where("window <> 0")
    shared = around.groupBy("window").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high")
    by_window = around.select("context", "before", "window").join(shared, "window").groupBy("context").agg(
        F.max("before").alias("before"), (least_words - F.min("before")).alias("after"), F.min("low").alias("low"), F.min("high").alias("high"))

    spans = places.select("_id", "_key", "place", "context").join(same.unionByName(neighbours).unionByName(by_window), "context").select(
        "_id", "_key", (F.col("place") - F.col("before")).alias("start"), (F.col("place") + F.col("after")).alias("end"),
        F.when(F.col("_id") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other"))

    in_text = Window.partitionBy("_id", "_key").orderBy("start", "end")
    reach = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    islands = spans.withColumn("_new", F.when(F.col("start") <= reach, 0).otherwise(1)).withColumn("_island", F.sum("_new").over(in_text))
    return islands.groupBy("_id", "_key", "_island").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("other").alias("other")).select(
        F.nullif("_id", F.lit(NO_ID)).alias("doc_id"), "start_word", "end_word", F.nullif("other", F.lit(NO_ID)).alias("other_doc_id"))
