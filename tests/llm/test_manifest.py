"""The manifest against trees built in plain Python, and what it finds in altered copies."""

from __future__ import annotations

import hashlib

import pytest

from logpulse.llm import manifest
from logpulse.llm.manifest import FIELDS, build_manifest, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, base string"


def _rows(sizes: dict) -> list[tuple]:
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 7
            rows.append((number % 1009, source, None if number % 5 == 0 else "en", number, None if number % 11 == 0 else f"é text\n{number}", "x"))
    return rows


def _digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:len(FIELDS)])


def _tree(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_digest(nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
        levels.append(nodes)
    return levels


def _siblings(levels, place):
    found = []
    for level in levels[:-1]:
        run = place - place % 3
        found += [d for k, d in enumerate(level[run:run + 3], run) if k != place]
        place //= 3
    return found


def _expected(rows) -> dict:
    by_source: dict = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([_leaf(r) for r in sorted(by_source[s], key=lambda r: r[0])]) for s in order]
    above = _tree([t[-1][0] for t in trees])
    return {row[0]: (_leaf(row), tree[-1][0], above[-1][0], "".join(_siblings(tree, place) + _siblings(above, number)))
            for number, (s, tree) in enumerate(zip(order, trees)) for place, row in enumerate(sorted(by_source[s], key=lambda r: r[0]))}


@pytest.mark.parametrize("sizes, large", [
    ({"a": 1}, 1 / 10_000), ({None: 4, "b": 30, "é": 1, "z": 3}, 0.2), ({f"s{k}": 1 + k % 3 for k in range(11)} | {"long": 800}, 0.01)])
def test_equals_plain_trees(spark, monkeypatch, sizes, large):
    monkeypatch.setattr(manifest, "LARGE_PART", large)  # the greater one makes low nodes take the way of a large table
    rows = _rows(sizes)
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    altered = [row if row[0] % 2 else (*row[:4], (row[4] or "new") + "!", "y") for row in rows]
    found = verify_documents(build_manifest(documents), spark.createDataFrame(altered, SCHEMA)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in found} == _expected(rows)
    assert len(found) == len(rows)
    assert all(r.verified == bool(r.doc_id % 2) and (r.folded_root == r.root) == r.verified for r in found)


def test_repeated_missing_and_unknown_rows(spark):
    rows = [(None, "a", "en", 1, "no id", ""), (1, "a", "en", 1, "twice", ""), (1, "a", "en", 1, "twice", ""), (1, None, "en", 1, "other", "")]
    known = build_manifest(spark.createDataFrame(rows, SCHEMA))
    found = verify_documents(known, spark.createDataFrame([*rows, (9, "a", "en", 1, "unknown", "")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.verified, r.leaf is None) for r in found) == [
        (0, True, False), (1, True, False), (1, True, False), (1, True, False), (9, False, True)]


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    known = build_manifest(nothing)
    assert known.root is None
    assert verify_documents(known, nothing).collect() == []
    assert [r.verified for r in verify_documents(known, spark.createDataFrame(_rows({"a": 1}), SCHEMA)).collect()] == [False]
