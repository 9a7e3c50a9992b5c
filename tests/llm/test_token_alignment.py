"""Token alignment against a byte-by-byte comparison of both tokenizers' whole outputs."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logpulse.llm import token_alignment
from logpulse.llm.token_alignment import _byte_letters, align, align_tokens

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["", " ", "  ", "a ", "a  ", " a", "\n a", "\x1c!!\x1c!!", "x  y", "　 a　b 。　", "<s> </s> <0x41> <|endoftext|>", "a▁b", "▁",
       "é é ﬁ ½", "it's 's x 's", "a\tb\r\n  c", "\x00 a", "😀 👨‍👩‍👧 z", "!! \x1c !!", "a \x85 b", None, "word " * 4000, "Same text, twice.", "Same text, twice."]


def _expected(texts):
    """Counts and groups of each text, from its whole token lists and one owner per byte."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_side.encode_special_tokens = True
    letters, found, counts = _byte_letters(), [], Counter()
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a]
        names = [b_side.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(n[3:5], 16)]) if b_side.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            found.append(None)
            continue
        owners = [[k for k, t in enumerate(side) for _ in t] for side in (bytes_a, bytes_b)]
        touching = sorted(set(zip(*owners)))
        links = [(a[x], b[y]) for x, y in touching]
        ends = [{*np.cumsum([len(t) for t in side]).tolist()} for side in (bytes_a, bytes_b)]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            part = [list(dict.fromkeys(owner[start:end])) for owner in owners]
            groups.append(",".join(str(a[k]) for k in part[0]) + "|" + ",".join(str(b[k]) for k in part[1]))
            start = end
        found.append((len(a), len(b), groups, links))
        counts.update(set(links))
    highest: dict = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return [(0,) * 6 + ("",) if f is None else (
        f[0], f[1], len(f[2]), len(f[3]), sum(counts[x] == highest[x[0]] for x in f[3]), sum(counts[x] for x in f[3]), ";".join(f[2])) for f in found]


@pytest.mark.parametrize("remembered", [400_000, 0])
def test_equals_comparison_of_whole_outputs(spark, mid_dir, monkeypatch, remembered):
    monkeypatch.setattr(token_alignment, "REMEMBERED", remembered)
    texts = ODD + [r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").limit(60).collect()]
    documents = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(3)
    got = {r.doc_id or 0: tuple(r)[1:] for r in align_tokens(documents, *FILES).collect()}
    assert [got[i] for i in range(len(texts))] == _expected(texts)


@given(st.lists(st.integers(1, 4), min_size=1, max_size=30), st.lists(st.integers(1, 4), min_size=1, max_size=30))
def test_groups_end_where_both_sides_end(a, b):
    (b if sum(b) < sum(a) else a).append(abs(sum(a) - sum(b)) or 1)
    if sum(a) != sum(b):
        (b if sum(b) < sum(a) else a).append(1)
    group_a, group_b, _, _ = align(np.array(a), np.array(b))
    both = set(np.cumsum(a)) & set(np.cumsum(b))
    assert len(set(group_a)) == len(set(group_b)) == len(both)
    assert {np.cumsum(b)[g] for g in group_a} == both


def test_large_batches_are_handled_in_small_groups():
    """A task's memory follows the size of a group, not that of the batches Spark hands it."""
    texts = ["word " * n for n in (300_000, 90_000, 10_000, 300_000, 1_000_000, 1)] + [None, ""]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    groups = [g.column(0).to_pylist() for g in token_alignment._small_groups(batch)]
    assert groups == [[0, 1, 2], [3], [4, 5, 6, 7]]
    assert list(token_alignment._small_groups(batch.slice(0, 0))) == []


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
