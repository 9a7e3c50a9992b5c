"""Interleave sources at target weights with proportionate-fair (Pfair) deadlines.

Each source's documents are put in a fixed pseudo-random order and cut into
blocks of equal size.  Block ``j`` of a source with the share ``w`` of all weights
is released at slot ``floor(j / w)`` and due by ``ceil((j + 1) / w)``; in every slot
the released block with the earliest deadline runs.  After any number of slots
a source is then less than one block away from its share.  Blocks are planned
on the driver, one small row each, and joined to the documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.tokens import whole_row

#: Stands for documents without a source, and for sources without a given weight.
OTHERS = "(others)"
#: Plans of up to so many blocks are sent to every task instead of dealing out the documents.
SMALL_PLAN = 500_000


def plan_blocks(weights: Mapping[str, float], sizes: Mapping[str, int], block_chars: int) -> Iterator[tuple[str, int, bool]]:
    """Each slot's source and block, and whether all sources have lasted until then.

    Weights are taken as exact fractions, so no rounding adds up.  Once a source
    has run out, the others go on by deadline without empty slots.
    """
    if any(weights[s] <= 0 for s in sizes):
        raise ValueError("weights must be positive")
    exact = {s: Fraction(weights[s]) for s in sizes}
    scale = lcm(*[w.denominator for w in exact.values()])
    parts = {s: int(w * scale) for s, w in exact.items()}
    total = sum(parts.values())
    block = lambda s, j: (j * total // parts[s], -(-(j + 1) * total // parts[s]), s, j)
    waiting = [block(s, 0) for s in parts]
    heapq.heapify(waiting)
    ready: list[tuple] = []
    slot, all_last = 0, True
    while waiting or ready:
        while waiting and (waiting[0][0] <= slot or not ready):
            _, deadline, s, j = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, s, j))
        _, s, j = heapq.heappop(ready)
        all_last = all_last and j * block_chars < sizes[s]
        # Empty texts at the very end may stand in a block of their own.
        if j * block_chars <= sizes[s]:
            yield s, j, all_last
            slot += 1
            heapq.heappush(waiting, block(s, j + 1))


def tempered_weights(sizes: Mapping[str, int], exponent: float = 0.5) -> dict[str, float]:
    """Target weights that lift small sources: size to a power below one."""
    return {s: max(n, 1) ** exponent for s, n in sizes.items()}


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = 50_000) -> DataFrame:
    """Documents with ``share``, ``source_block``, ``slot`` and ``in_mix``.

    Reading in order of ``slot`` gives the mixture.  ``weights`` names target
    weights by ``source``; sources it leaves out share the weight of
    ``"(others)"`` and must not occur if that has none.  Without ``weights`` each
    source gets the square root of its size.  No document is
    dropped: ``in_mix`` marks the slots before the first source runs out, up to
    which the weights hold.  A null source belongs to the others, a null text
    has size 0.  Documents longer than a block leave the slots they fill to
    themselves.  Columns of ``documents`` with these names are replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("share", "source_block", "slot", "in_mix")
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    share = F.coalesce("source", F.lit(OTHERS))
    if weights is not None:
        share = F.when(F.col("source").isin([s for s in weights if s != OTHERS]), F.col("source")).otherwise(OTHERS)
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.xxhash64("doc_id", F.lit(17))
    placed = documents.select(whole_row(documents), "doc_id", share.alias("share"), size.alias("_size"), order.alias("_order"),
                              F.pmod(order, F.lit(salts)).alias("_salt"))

    # Running sizes: within a slice of each source, plus the slices before it.
    slices = placed.groupBy("share", "_salt").agg(F.sum("_size").alias("_n"))
    before = Window.partitionBy("share").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("share", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), "_n")
    sizes = {r.share: r.n for r in slices.groupBy("share").agg(F.sum("_n").alias("n")).collect()}
    plan = list(plan_blocks(weights or tempered_weights(sizes), sizes, block_chars)) if sizes else []
    names, blocks, lasting = zip(*plan) if plan else ((), (), ())
    slots = spark.createDataFrame(pa.table({
        "share": pa.array(names, pa.string()), "source_block": pa.array(blocks, pa.int64()),
        "slot": pa.array(range(len(plan)), pa.int64()), "in_mix": pa.array(lasting, pa.bool_())}))

    within = Window.partitionBy("share", "_salt").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_offset") + F.coalesce(F.sum("_size").over(within), F.lit(0))
    placed = placed.join(slices.drop("_n"), ["share", "_salt"]).withColumn("source_block", F.floor(start / block_chars))
    placed = placed.join(F.broadcast(slots) if len(plan) <= SMALL_PLAN else slots, ["share", "source_block"])
    return placed.select("_row.*", "share", "source_block", "slot", "in_mix")
