"""Connected components of a link table, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.session import checkpoint_root

#: Most links that a task has to hold on average.
ROWS = 200_000


def _pairs(links: DataFrame, *pairs: tuple[str, str], names: tuple[str, str] = ("a", "b")) -> DataFrame:
    """For each row, one row of two columns for each of ``pairs``."""
    return links.select(F.inline(F.array(*[F.struct(*[F.col(c).alias(n) for c, n in zip(p, names)]) for p in pairs])))


def _smallest(links: DataFrame) -> DataFrame:
    """For each node ``a``, the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two columns of comparable ids.  Each round hangs neighbours
    under the smallest node they know (alternating large and small stars), so
    the number of rounds grows with the logarithm of a component's diameter
    and the table never grows.  A node with very many links is one row in the
    aggregate and is split by adaptive joins.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct().checkpoint()
    # Link tables are small beside the texts; many near-empty partitions would cost more than the links.
    parts = 1 + edges.count() // ROWS
    # Edges are distinct, so their number and the XOR of their hashes tell whether a round changed any.
    content = lambda table: table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    before, now = None, content(edges)
    while now != before:
        both = _pairs(edges.coalesce(parts), ("a", "b"), ("b", "a"))
        # Large star: larger neighbours of a node move to its smallest neighbour.
        large = (both.join(_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct().coalesce(parts))
        # Small star: smaller neighbours of a node, and itself, move there too.
        small = large.join(_smallest(large), "a")
        edges = _pairs(small, ("b", "root"), ("a", "root")).where("a <> b").distinct().coalesce(parts).checkpoint()
        before, now = now, content(edges)
    return _pairs(edges, ("a", "b"), ("b", "b"), names=("node", "component")).distinct()
