"""SimHash groups against all pairs, with groups that are cut into tiles."""

from __future__ import annotations

import random

import pytest
import xxhash

from logpulse.llm import fingerprints
from logpulse.llm.fingerprints import similar_fingerprints


def _rows() -> list[tuple]:
    """Random words with near copies and odd rows, made up for this test."""
    rng = random.Random(11)
    word = lambda: rng.choice("alpha Beta gamma delta eps".split()) + str(rng.randrange(50))
    base = [word() for _ in range(400)]
    rows = [(i, " ".join(word() for _ in range(rng.randrange(1, 40)))) for i in range(40)]
    for i in range(60):
        near = list(base)
        for _ in range(i % 6):
            near[rng.randrange(400)] = "changed"
        rows.append((100 + i, "\t".join(near)))
    rows += [(300, None), (301, ""), (302, " \n"), (303, "one two"), (304, "ONE  two"), (305, "one two six"), (None, "no id"), (306, "no id"),
             (100, "one two"), (307, "same " * 5000), (308, "same " * 4000)]
    return rows


def _expected(rows):
    bits = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(len(words) - 2)] if len(words) > 2 else [b" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    ids = [-1 if i is None else i for i, _ in rows]
    group = list(ids)
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(len(rows)):
                if ((bits[a] ^ bits[b]).bit_count() <= 3 or ids[a] == ids[b]) and group[b] > group[a]:
                    group[b], changed = group[a], True
    return sorted((i, format(x, "016x"), g) for i, x, g in zip(ids, bits, group))


@pytest.mark.parametrize("tile, square", [(2048, 256), (5, 3)])
def test_groups_equal_all_pairs(spark, monkeypatch, tile, square):
    monkeypatch.setattr(fingerprints, "TILE", tile)
    monkeypatch.setattr(fingerprints, "SQUARE", square)
    rows = _rows()
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bits string").repartition(4)
    got = [(-1 if r.doc_id is None else r.doc_id, r.fingerprint, -1 if r.component_id is None else r.component_id)
           for r in similar_fingerprints(documents).collect()]
    assert sorted(got) == _expected(rows)


def test_empty_table(spark):
    assert similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).collect() == []
