"""Remove passages that already stand earlier in the collection.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  Spark
deals the hashes out by value, so that all places of a window meet in one
task, which keeps the first place (smallest document id, then earliest word)
and reports the others.  Overlapping reports merge into maximal intervals, and
the words in them are removed.

A window that is frequent, such as a licence text in a third of all documents,
is reduced to one place for each group of texts before it is sent, so no task
receives all its copies.  Memory for each task is the session's number of
shuffle partitions against the collection's size, as for any Spark sort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.tokens import NO_ID, WordBatch, bound_batches, mix, text_groups, whole_row

SENT = "part int, ids binary, keys binary, counts binary, starts binary, hashes binary"
SENT_ARROW = pa.schema([("part", pa.int32()), *[(n, pa.binary()) for n in ("ids", "keys", "counts", "starts", "hashes")]])
FOUND = "_id long, _key long, _starts binary"
FOUND_ARROW = pa.schema([("_id", pa.int64()), ("_key", pa.int64()), ("_starts", pa.binary())])


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)


def _later_places(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of each hash's first place, and of the places after it.

    ``places`` order the windows; equal places are one and the same window.
    """
    order = np.argsort(hashes)
    begins = _runs(hashes[order])
    sizes = np.diff(np.append(begins, len(order)))
    single = order[begins[sizes == 1]]
    many = order[np.repeat(sizes > 1, sizes)]
    many = many[np.lexsort((places[many], hashes[many]))]
    begins = _runs(hashes[many])
    first = np.repeat(many[begins], np.diff(np.append(begins, len(many))))
    return np.concatenate((single, many[begins])), many[places[many] > places[first]]


def _pack(parts: np.ndarray, ids, keys, docs, starts, hashes=None) -> pa.RecordBatch:
    """A row for each part with its windows, which come in document order.

    ``docs`` index ``ids`` and ``keys``.  Word positions are stored as steps
    from the one before, by byte planes, since the upper planes compress to
    nothing.  Of a hash the lowest byte is left out: the part tells most of it.
    """
    order = np.argsort(parts, kind="stable")
    parts, docs, starts = parts[order], docs[order], starts[order].astype(np.uint32)
    rows = []
    begins = _runs(parts)
    for a, b in zip(begins, [*begins[1:], len(parts)]):
        runs = _runs(docs[a:b])
        seen = docs[a:b][runs]
        steps = np.diff(starts[a:b], prepend=np.uint32(0))
        steps[runs] = starts[a:b][runs]
        rows.append((
            int(parts[a]), ids[seen].tobytes(), keys[seen].tobytes(), np.diff(np.append(runs, b - a)).astype(np.uint32).tobytes(),
            steps.view(np.uint8).reshape(-1, 4).T.tobytes(),
            None if hashes is None else hashes[order[a:b]].view(np.uint8).reshape(-1, 8)[:, 1:].tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SENT_ARROW)], schema=SENT_ARROW)


def _unpack(batch: pa.RecordBatch) -> Iterator[tuple]:
    """``ids, keys, counts, starts, hashes`` of each row; ``hashes`` may be None."""
    for ids, keys, counts, steps, hashes in zip(*(batch.column(i).to_pylist() for i in range(1, 6))):
        counts = np.frombuffer(counts, np.uint32)
        steps = np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
        total = np.cumsum(steps, dtype=np.int64)
        runs = np.cumsum(counts, dtype=np.int64) - counts
        starts = (total - np.repeat(total[runs] - steps[runs], counts)).astype(np.uint32)
        if hashes is not None:
            wide = np.zeros((len(starts), 8), np.uint8)
            wide[:, 1:] = np.frombuffer(hashes, np.uint8).reshape(-1, 7)
            hashes = wide.view(np.uint64).ravel()
        yield np.frombuffer(ids, np.int64), np.frombuffer(keys, np.int64), counts, starts, hashes


def _home(ids: np.ndarray, keys: np.ndarray, parts: int) -> np.ndarray:
    """The part in which what was found for a document comes together."""
    return (mix((ids ^ keys).view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _send(window: int, parts: int) -> Callable:
    """Windows by hash, once for each group of texts; repeats within a group as found."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            ids, keys = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            by_id = np.lexsort((keys, ids))
            ids, keys = ids[by_id], keys[by_id]
            batch = WordBatch([texts[i] for i in by_id])
            counts = np.maximum(np.diff(batch.first) - window + 1, 0)
            docs = np.repeat(np.arange(len(ids)), counts)
            if not len(docs):
                continue
            starts = np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes = batch.grams(window)[batch.first[docs] + starts]
            rank = np.cumsum(np.concatenate(([0], ids[1:] != ids[:-1])))
            first, later = (np.sort(x) for x in _later_places(hashes, rank[docs] << 32 | starts))
            yield _pack((hashes[first] % np.uint64(parts)).astype(np.int32), ids, keys, docs[first], starts[first], hashes[first])
            if len(later):
                yield _pack(_home(ids, keys, parts)[docs[later]], ids, keys, docs[later], starts[later])

    return run


def _meet(parts: int) -> Callable:
    """All places of a window are here: find those after the first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        for batch in batches:
            known = batch.column(5).is_null()
            if known.true_count:
                yield batch.filter(known)
            kept += _unpack(batch.filter(known.cast(pa.int8()).to_numpy() == 0) if known.true_count else batch)
        if kept:
            ids, keys, counts, starts, hashes = (np.concatenate(x) for x in zip(*kept))
            kept.clear()
            docs = np.repeat(np.arange(len(ids), dtype=np.uint32), counts)
            rank = np.unique(ids, return_inverse=True)[1].astype(np.int64)
            later = np.sort(_later_places(hashes, rank[docs] << 32 | starts)[1])
            if len(later):
                yield _pack(_home(ids, keys, parts)[docs[later]], ids, keys, docs[later], starts[later])

    return run


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with the starts of all its later windows."""
    kept = [x[:4] for batch in batches for x in _unpack(batch)]
    if kept:
        ids, keys, counts, starts = (np.concatenate(x) for x in zip(*kept))
        kept.clear()
        order = np.lexsort((keys, ids))
        ends = np.cumsum(counts, dtype=np.int64)
        ids, keys, begins, ends = ids[order], keys[order], (ends - counts)[order], ends[order]
        new = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]))))
        for k in range(0, len(new), 1000):
            own = [range(a, b) for a, b in zip(new[k:k + 1000], [*new[k + 1:k + 1001], len(ids)])]
            found = [np.sort(np.concatenate([starts[begins[i]:ends[i]] for i in x])).tobytes() for x in own]
            first = new[k:k + 1000]
            yield pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(keys[first]), pa.array(found, pa.binary())], schema=FOUND_ARROW)


def _cut(window: int, at: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_groups([batch]):
                out, totals, removed = [], [], []
                for text, found in zip(texts, rows.column(rows.num_columns - 1).to_pylist()):
                    words = text.split()
                    totals.append(len(words))
                    if found:
                        starts = np.frombuffer(found, np.uint32).astype(np.int64)
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, starts, 1)
                        np.add.at(change, starts + window, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    removed.append(totals[-1] - len(words))
                    out.append(b" ".join(words))
                columns = [rows.column(i) for i in range(rows.num_columns - 1)]
                columns[at] = pa.array(out, pa.binary()).cast(pa.string())
                names = rows.schema.names[:-1] + ["n_words", "n_removed"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], names=names)

    return run


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Documents without the words of windows that also start earlier.

    ``documents`` has ``doc_id`` (integer) and ``text``; other columns pass
    through, except ``n_words`` and ``n_removed``, which are replaced by the
    number of words before and of those removed.  ``text`` becomes the
    remaining words with one blank between them; null and blank texts become
    empty.  "Earlier" is a smaller ``doc_id`` or, in one document, an earlier
    word.  Repeated rows are one document and don't remove each other's words.
    Rows of one ``doc_id`` with several texts are compared by word position
    alone.  A missing ``doc_id`` counts as the smallest.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.drop("n_words", "n_removed")
    own_id, own_key = F.coalesce("doc_id", F.lit(NO_ID)), F.xxhash64("text")
    found = (
        documents.select(own_id.cast("long").alias("_id"), own_key.alias("_key"), "text")
        .mapInArrow(_send(window, parts), SENT)
        .repartition(parts, "part")
        .mapInArrow(_meet(parts), SENT)
        .repartition(parts, "part")
        .mapInArrow(_gather, FOUND)
        .withColumnRenamed("_starts", "_found")
    )
    joined = documents.select(whole_row(documents), own_id.cast("long").alias("_id"), own_key.alias("_key")).join(found, ["_id", "_key"], "left")
    names = documents.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema) + ", n_words long, n_removed long"
    return joined.select("_row.*", F.col("_found").alias("_found_starts")).mapInArrow(_cut(window, names.index("text")), schema)
