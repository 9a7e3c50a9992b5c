"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into byte ranges.  Where ranges of both end at the
same byte, the tokens so far form a group; within a group, tokens that share
bytes are linked.  Groups are found by pointer jumping: every token points to
the farthest-right token that overlaps it, and doubling these steps leads each
one to the last token of its group.

Neither tokenizer joins a letter to a blank after it, so texts are cut there,
and each distinct piece (a word, mostly) is encoded and aligned once per task.
How often two token ids are linked is counted over all documents: a task hands
on one row per group of texts, with the pairs of ids that occur in it, and gets
back the counts of just these.  So no table of all pairs is held anywhere, and
what a task holds does not depend on how much text it reads.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.tokens import bound_batches
from logpulse.session import checkpoint_root, job_dir

#: Pieces that a task remembers before it starts anew.
REMEMBERED = 400_000
#: Texts are encoded and counted in groups of about this many bytes; only a longer text makes a larger group.
TOGETHER = 2_000_000

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_CHUNK = ("chunk long, doc_id array<long>, " + ", ".join(f"{c} array<long>" for c in _COUNTS)
          + ", groups array<string>, last array<int>, link array<int>, times array<int>, pair array<long>, documents array<int>")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class _Pair:
    """The two tokenizers, loaded from the contents of their files, with the bytes of each token id."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        self.bytes_a = [bytes(letters.get(c, 0) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        # A piece with a blank after a letter would make cutting there unsafe.
        blank_inside = any("▁" in p.lstrip("▁") for p in names)
        self.cut = re.compile(r"(?!)" if blank_inside else r"(?<=\S)(?= .)", re.DOTALL)

    def encode(self, parts: list[str], together: int = 500) -> tuple[list[str], list[int], list[int], list[str]]:
        """Token ids of both sides for texts that begin with a blank.

        Many texts are encoded as one, unless they end in a blank.  Returns the
        texts in the order of their tokens, the tokens, and the texts that a
        tokenizer alters.
        """
        solid = [p for p in parts if not p[-1].isspace()]
        blocks = [solid[k:k + together] for k in range(0, len(solid), together)] + [[p] for p in parts if p[-1].isspace()]
        texts = ["".join(block) for block in blocks]
        coded = zip(blocks, texts, self.a.encode_batch(texts, add_special_tokens=False), self.b.encode([t[1:] for t in texts], num_threads=1))
        spelled, all_a, all_b, again = [], [], [], []
        for block, text, a, b in coded:
            a, text = a.ids, text.encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) == text == b"".join(map(self.bytes_b.__getitem__, b)):
                spelled += block
                all_a += a
                all_b += b
            else:
                again += block
        if together == 1 or not again:
            return spelled, all_a, all_b, again
        single = self.encode(again, 1)
        return spelled + single[0], all_a + single[1], all_b + single[2], single[3]


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two cuts of the same bytes, given the tokens' lengths.

    Returns the group of each token of either side, as the number of the last
    token of the second side in it, and for each token of the first side the
    first and last token of the second that it is linked with.
    """
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    n = len(ends_a)
    first = np.searchsorted(ends_b, ends_a - sizes_a, side="right")
    last = np.searchsorted(ends_b, ends_a)
    over = np.searchsorted(ends_a, ends_b)
    # Tokens of the second side stand behind those of the first; the last one of a group points to itself.
    step = np.concatenate((n + last, np.where(ends_a[over] > ends_b, over, n + np.arange(len(ends_b)))))
    while not np.array_equal(further := step[step], step):
        step = further
    return step[:n] - n, step[n:] - n, first, last


def _spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + sizes[i] - 1`` for each ``i``, one after another."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Pieces:
    """Alignments of the distinct pieces met so far; piece ``k`` is described by the ``k``-th entries."""

    def __init__(self, pair: _Pair):
        self.pair, self.place, self.groups = pair, {}, []
        self.counts = np.zeros((0, 4), np.int64)
        self.links, self.first = np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in side], np.int64) for side in (pair.bytes_a, pair.bytes_b))
        # Each id as text, followed by a comma or by what ends its side of a group.
        self.signs_a = [f"{i}{sign}" for i in range(len(self.sizes_a)) for sign in ",|"]
        self.signs = self.signs_a + [f"{i}{sign}" for i in range(len(self.sizes_b)) for sign in ",;"]
        self.sign_sizes = np.array([len(t) for t in self.signs], np.int64)

    def add(self, pieces: list[str]) -> None:
        spelled, a, b, altered = self.pair.encode(pieces)
        pieces, a, b = spelled + altered, np.array(a, np.int64), np.array(b, np.int64)
        ends = np.cumsum([len(p.encode()) for p in spelled])
        per_a, per_b = (np.diff(np.searchsorted(np.cumsum(sizes[ids]), ends, side="right"), prepend=0) if spelled else np.zeros(0, np.int64)
                        for sizes, ids in ((self.sizes_a, a), (self.sizes_b, b)))
        per_a, per_b = (np.append(per, np.zeros(len(altered), np.int64)) for per in (per_a, per_b))
        end_a, end_b = np.append(0, np.cumsum(per_a)), np.append(0, np.cumsum(per_b))
        if len(a):
            group_a, group_b, first, last = align(self.sizes_a[a], self.sizes_b[b])
        else:
            group_a = group_b = first = last = a
        width = last - first + 1
        links = np.repeat(a, width) * len(self.sizes_b) + b[_spread(first, width)]
        link_end = np.append(0, np.cumsum(width))[end_a]
        closes = np.append(0, np.cumsum(group_b == np.arange(len(b))))[end_b]
        self.groups += self._texts(a, b, group_a, group_b, end_a, end_b)
        self.counts = np.vstack((self.counts, np.stack((per_a, per_b, np.diff(closes), np.diff(link_end)), axis=1)))
        self.first = np.append(self.first, self.first[-1] + link_end[1:])
        self.links = np.append(self.links, links)
        self.place.update(zip(pieces, range(len(self.place), len(self.place) + len(pieces))))

    def _texts(self, a, b, group_a, group_b, end_a, end_b) -> list[str]:
        """The groups of each piece as ``a1,a2|b1;a3|b2``.

        Every token is written with the sign that follows it, all in one text, which is then cut into pieces.
        """
        ends = lambda group: np.diff(group, append=-1) != 0
        at_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        at_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
        written = np.empty(len(a) + len(b), np.int64)
        written[at_a] = 2 * a + ends(group_a)
        written[at_b] = len(self.signs_a) + 2 * b + ends(group_b)
        text = "".join(map(self.signs.__getitem__, written.tolist()))
        cuts = np.append(0, np.cumsum(self.sign_sizes[written]))[end_a + end_b].tolist()
        return [text[i:j - 1] if j > i else "" for i, j in zip(cuts, cuts[1:])]


def _chunk_row(chunk: int, ids: pa.Array, texts: list[str | None], known: _Pieces, digest: bool) -> pa.RecordBatch:
    """One row for a batch of documents: their counts, and how often each holds which pair of ids."""
    cut = known.pair.cut
    pieces = [cut.split(" " + t) if t else [] for t in texts]
    known.add(list(set().union(*pieces) - known.place.keys()))
    places = [list(map(known.place.__getitem__, p)) for p in pieces]
    sizes = np.array([len(p) for p in places], np.int64)
    flat = np.fromiter(chain.from_iterable(places), np.int64, sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes)
    # A piece whose tokens don't spell it leaves its document without tokens.
    spelled = np.bincount(owner[known.counts[flat, 0] == 0], minlength=len(texts)) == 0
    flat, owner = flat[spelled[owner]], owner[spelled[owner]]
    counts = [np.bincount(owner, known.counts[flat, k], minlength=len(texts)).astype(np.int64) for k in range(4)]
    groups = [";".join([known.groups[k] for k in p]) if good else "" for p, good in zip(places, spelled)]
    if digest:
        groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]

    used, times = np.unique(owner * len(known.groups) + flat, return_counts=True)
    owner, piece = np.divmod(used, max(len(known.groups), 1))
    width = known.first[piece + 1] - known.first[piece]
    pairs, local = np.unique(known.links[_spread(known.first[piece], width)], return_inverse=True)
    held, back = np.unique(np.repeat(owner, width) * max(len(pairs), 1) + local, return_inverse=True)
    times = np.bincount(back, np.repeat(times, width), minlength=len(held)).astype(np.int32)
    owner, link = np.divmod(held, max(len(pairs), 1))
    documents = np.bincount(link, minlength=len(pairs)).astype(np.int32)
    last = np.searchsorted(owner, np.arange(len(texts)), side="right").astype(np.int32)
    values = [pa.array([chunk]), *(pa.array([v]) for v in (ids.to_numpy(zero_copy_only=False), *counts))] if not ids.null_count else [
        pa.array([chunk]), pa.array([ids.to_pylist()], pa.list_(pa.int64())), *(pa.array([v]) for v in counts)]
    values += [pa.array([groups], pa.list_(pa.string())), *(pa.array([v]) for v in (last, link.astype(np.int32), times, pairs, documents))]
    return pa.RecordBatch.from_arrays(values, names=[f.split()[0] for f in _CHUNK.split(", ")])


def _small_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch of ids and texts where its texts pass a multiple of ``TOGETHER`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.maximum(np.cumsum(sizes) - 1, 0) // TOGETHER
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    return (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:]) if j > i)


def _aligned(files, digest: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _Pair(*files.value)
        known, chunk = _Pieces(pair), TaskContext.get().partitionId() << 32
        for batch in chain.from_iterable(map(_small_groups, batches)):
            yield _chunk_row(chunk, batch.column(0), batch.column(1).to_pylist(), known, digest)
            chunk += 1
            if len(known.place) > REMEMBERED:
                known = _Pieces(pair)

    return run


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Back to one row per document, with the corpus-wide counts of its links."""
    whole = lambda values: np.append(0, np.cumsum(values, dtype=np.int64))
    for batch in batches:
        for row in range(batch.num_rows):
            value = {name: column[row].values for name, column in zip(batch.schema.names, batch.columns) if name != "chunk"}
            last = np.append(0, value["last"].to_numpy())
            link, times = value["link"].to_numpy(), value["times"].to_numpy()
            totals, best = value["total"], value["best"]
            totals, best = (np.zeros(0, np.int64) if v is None else v.to_numpy(zero_copy_only=False).astype(np.int64) for v in (totals, best))
            sums = [np.diff(whole(v[link] * times)[last]) for v in (best, totals)]
            yield pa.RecordBatch.from_arrays([value["doc_id"], *[value[c] for c in _COUNTS], *map(pa.array, sums), value["groups"]],
                                             names=["doc_id", *_COUNTS, "n_best", "count_sum", "groups"])


def align_tokens(documents: DataFrame, byte_level: str, pieces: str, digest: bool = False) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``byte_level`` is the file of a byte-level tokenizer (A), ``pieces`` that of
    a sentence piece model (B); both encode the text after one blank.
    ``groups`` lists the token ids as ``a1,a2|b1;a3|b2,b3``, or is its SHA-256
    with ``digest``, which spares long texts the way through the shuffle.
    A link's count is the number of documents in which its two ids are linked.
    ``count_sum`` adds these up, and ``n_best`` counts the links that no other
    link of the same A id exceeds.

    Null and empty texts, and texts that a tokenizer alters, have zeros and no
    groups.  Repeated rows count each time; missing ids stay missing.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    bound_batches(spark)
    contents = []
    for path in (byte_level, pieces):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = spark.sparkContext.broadcast(contents)
    folder = job_dir(spark, "token-alignment")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Readers take many rows of a file at once, and these rows are large.
    texts.mapInArrow(_aligned(files, digest), _CHUNK).write.option("maxRecordsPerFile", 16).parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")

    found = chunks.select("chunk", F.inline(F.arrays_zip("pair", "documents")))
    totals = found.groupBy("pair").agg(F.sum("documents").alias("total"))
    width = _piece_count(contents[1])
    totals = totals.withColumn("a", F.floor(F.col("pair") / width))
    totals.write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    highest = totals.groupBy("a").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "a").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    # Each batch gets its own pairs back, in the order in which it numbered them.
    own = found.select("chunk", "pair").join(totals, "pair").groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("pair", "total", "best"))).alias("own"))
    scored = chunks.drop("pair", "documents").join(own, "chunk", "left").select("*", "own.total", "own.best").drop("own")
    return scored.mapInArrow(_scored, "doc_id long, " + ", ".join(f"{c} long" for c in [*_COUNTS, "n_best", "count_sum"]) + ", groups string")


def _piece_count(model: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
