"""Ordered scans that never put a whole group in one task.

A running total or "previous row" per monitor run is a scan in order over the
run.  Sorting a whole run in one task does not scale: a run can hold any share
of all rows.  These helpers cut each group into blocks (for time, UTC days;
for batch ids, fixed ranges), scan each block in its own task, and add a carry
from the earlier blocks of the group.  The carry comes from a table with one
row per block, so its own ordered scan is tiny (a run of ten years has 3,650
day blocks).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: ``how`` is ``sum`` or ``max``; ``inclusive``
    counts the current row, otherwise only strictly earlier rows."""

    name: str
    value: Column
    how: str = "sum"
    inclusive: bool = True


def _agg(how: str):
    return {"sum": F.sum, "max": F.max}[how]


def blocked_prefix(
    df: DataFrame,
    keys: list[str],
    block: Column | str,
    order: list[str],
    prefixes: list[Prefix],
) -> DataFrame:
    """Add running aggregates over ``order`` within each group of ``keys``.

    ``block`` must not decrease along ``order`` within a group, and ``order``
    must be unique within a group.  Sums of an empty prefix are 0; maxima NULL.
    If ``block`` names a column of ``df``, the rows stay dealt out by it, and
    another scan over the same blocks need not shuffle or sort them again.
    """
    at = block if isinstance(block, str) else "_block"
    with_block = df if isinstance(block, str) else df.withColumn(at, block)
    for p in prefixes:
        with_block = with_block.withColumn(f"_v_{p.name}", p.value)
    inner_w = Window.partitionBy(*keys, at).orderBy(*order)
    inner = with_block.select(
        "*",
        *[
            _agg(p.how)(f"_v_{p.name}")
            .over(inner_w.rowsBetween(Window.unboundedPreceding, 0 if p.inclusive else -1))
            .alias(f"_in_{p.name}")
            for p in prefixes
        ],
    )
    totals = with_block.groupBy(*keys, at).agg(
        *[_agg(p.how)(f"_v_{p.name}").alias(f"_t_{p.name}") for p in prefixes]
    )
    carry_w = Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, at,
        *[_agg(p.how)(f"_t_{p.name}").over(carry_w).alias(f"_c_{p.name}") for p in prefixes],
    )
    joined = inner.join(carry, [*keys, at], "left")
    out = []
    for p in prefixes:
        inn, car = F.col(f"_in_{p.name}"), F.col(f"_c_{p.name}")
        if p.how == "sum":
            out.append((F.coalesce(inn, F.lit(0)) + F.coalesce(car, F.lit(0))).alias(p.name))
        else:
            out.append(F.greatest(inn, car).alias(p.name))
    return joined.select(*df.columns, *out)
