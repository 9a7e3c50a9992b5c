"""Merkle manifest of a document table: one digest vouches for every row.

Each row is a leaf.  The leaves of a source, in order of their ids, form a tree
in which three neighbours at a time become one digest, up to the source's
subroot; the subroots, in order of their sources, form the tree above them in
the same way.  ``build_manifest`` stores every inner node as a row that names
its parent.  ``verify_documents`` lets each row of a later copy climb these
links by a recursive query, and tells whether it still leads to the root.

Node ids are computed from a leaf's place in the sorted table, so building a
level needs one small grouping and no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.tokens import evaluate_once
from logpulse.session import job_dir

#: The columns that a leaf vouches for, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of an inner node.
RUN = 3
#: Levels built at once.
LEVELS = 6
#: Levels from here on belong to the tree above the sources; the level before links the two.
ABOVE = 32
#: Nodes with more than this part of all leaves below them are broadcast, since
#: many rows climb through each; at most a few times as many nodes can be that large.
LARGE_PART = 1 / 10_000

_CLIMB_SETTINGS = {
    "spark.sql.cteRecursionRowLimit": "-1",  # it guards against endless queries; this one ends at the root
    # Each step deals its rows out evenly, so there is no skew to split.
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "false",
}

_CLIMB = """
WITH RECURSIVE climb(row, step, parent, slot, high, folded, siblings) AS (
  SELECT row, step, parent, slot, high, folded, CAST('' AS BINARY) FROM {starts}
  UNION ALL
  SELECT row, step + 1, parent, slot, high,
         CASE WHEN kids IS NULL THEN folded
              ELSE unhex(sha2(lower(hex(concat(before, folded, after))), 256)) END,
         concat(before, after)
  FROM (
    SELECT /*+ HINT */ c.row, c.step, n.parent, n.slot, n.high, c.folded, n.kids,
           coalesce(substring(n.kids, 1, 32 * c.slot), CAST('' AS BINARY)) AS before,
           coalesce(substring(n.kids, 32 * c.slot + 33), CAST('' AS BINARY)) AS after
    FROM climb c JOIN {nodes} n ON c.parent = n.id WHERE c.high = HIGH)
)
SELECT * FROM climb
"""


@dataclass(frozen=True)
class Manifest:
    """``leaves`` and inner ``nodes`` with links to their parents, ``subroots`` by source, and the ``root`` over ``size`` leaves.

    Digests in the tables are binary.  ``root`` is hexadecimal, or missing for an empty table.
    """

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None
    size: int


def row_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 over the fields, each as its length in bytes, a colon and its value; ``-`` if missing."""
    texts = [F.col(f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a shared folder and go on from there."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _node_id(first: Column, level: Column) -> Column:
    """A number for the node of that level above the leaf number ``first``."""
    return F.shiftleft(first, 6) + level


def _placed(rows: DataFrame, group: str, order: list[str], path: str) -> DataFrame:
    """Add ``place`` (from 0) within each group, the group's size ``n`` and a number ``base`` of its own.

    Rows are sorted over all tasks and counted per task and group, so no group
    is ever gathered.  The numbers from ``base`` to ``base + n`` belong to one
    group only.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    stored = _stored(placed.select("*", F.monotonically_increasing_id().alias("spot")), path).withColumn("part", F.shiftright("spot", 33))
    runs = stored.groupBy(group, "part").agg(F.min("spot").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy(group)
    runs = runs.select(
        F.col(group).alias("_group"), F.col("part").alias("_part"), F.min("first").over(whole).alias("base"), F.sum("size").over(whole).alias("n"),
        (F.sum("size").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") - F.col("first")).alias("_shift"))
    joined = stored.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part")))
    return joined.withColumn("place", F.col("spot") + F.col("_shift")).drop("spot", "part", "_group", "_part", "_shift")


def _linked(nodes: DataFrame, end: Column) -> DataFrame:
    """Add the ``parent`` of each node and its ``slot`` there; the last node of a tree leads to ``end``."""
    inner = F.col("n") > 1
    first = F.col("base") + F.floor(F.col("place") / RUN) * RUN * F.col("width")
    return nodes.withColumns({
        "parent": F.when(inner, _node_id(first, F.col("level") + 1)).otherwise(end),
        "slot": F.when(inner, F.col("place") % RUN).cast("int")})


def _raised(below: str) -> Column:
    """The nodes above the ``below`` ones, an array in order of place: each run of three becomes one."""
    starts = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / RUN).cast("int"))
    runs = F.transform(starts, lambda k: F.slice(below, k * RUN + 1, RUN))
    above = F.transform(runs, lambda run: F.struct(
        F.floor(run[0]["place"] / RUN).alias("place"),
        F.aggregate(run, F.lit(b""), lambda kids, node: F.concat(kids, node["digest"])).alias("kids"),
        F.aggregate(run, F.lit(0).cast("long"), lambda sum_, node: sum_ + node["leaves"]).alias("leaves")))
    digest = lambda node: F.unhex(F.sha2(F.lower(F.hex(node["kids"])).cast("binary"), 256))
    return F.transform(above, lambda node: F.struct(
        node["place"].alias("place"), digest(node).alias("digest"), node["leaves"].alias("leaves"), node["kids"].alias("kids")))


def _build_levels(leaves: DataFrame, level: int, end: Column, folder: str) -> list[DataFrame]:
    """Tables of the given nodes and all those above them.

    ``LEVELS`` levels are built at once, for blocks of as many neighbours as meet within these.
    """
    most = leaves.agg(F.max("n")).first()[0] or 0
    tables, width = [_linked(leaves.withColumns({"level": F.lit(level), "width": F.lit(1).cast("long")}), end)], 1
    while most > 1:
        size = RUN ** LEVELS
        built = tables[-1].where((F.col("n") > 1) & (F.col("level") == level)).groupBy("base", "n", F.floor(F.col("place") / size)).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest", "leaves"))).alias("_0")).select("base", "n", "_0")
        for k in range(1, LEVELS + 1):
            goes_on = F.ceil(F.col("n") / RUN ** (k - 1)) > 1
            built = evaluate_once(built, **{f"_{k}": F.when(goes_on, _raised(f"_{k - 1}"))})
        steps = [F.struct(F.lit(level + k).alias("level"), F.lit(width * RUN ** k).cast("long").alias("width"),
                          F.ceil(F.col("n") / RUN ** k).alias("n"), F.col(f"_{k}").alias("nodes")) for k in range(1, LEVELS + 1)]
        nodes = built.select("base", F.inline(F.array(*steps))).select("base", "level", "width", "n", F.inline("nodes"))
        level, width, most = level + LEVELS, width * size, -(-most // size)
        identity = _node_id(F.col("base") + F.col("place") * F.col("width"), F.col("level"))
        tables.append(_stored(_linked(nodes.withColumn("id", identity), end), f"{folder}/nodes-{level}"))
    return tables


def _union(tables: list[DataFrame], columns: list[str]) -> DataFrame:
    out = tables[0].select(*columns)
    for table in tables[1:]:
        out = out.unionByName(table.select(*columns))
    return out


def build_manifest(documents: DataFrame, fields: tuple[str, ...] = FIELDS) -> Manifest:
    """Build the trees over ``documents``, with ``source`` naming the tree and ``doc_id`` the order in it.

    Missing ids and sources come first; rows that repeat an id are ordered by
    their digests.  Columns beyond ``fields`` are left out of account.
    """
    spark = documents.sparkSession
    folder = job_dir(spark, "manifest")
    rows = documents.select("doc_id", "source", row_digest(fields).alias("digest"))
    leaves = _placed(rows, "source", ["doc_id", "digest"], f"{folder}/leaves").withColumn("leaves", F.lit(1).cast("long"))
    crossing_id = _node_id(F.col("base"), F.lit(ABOVE - 1))
    levels = _build_levels(leaves, 0, crossing_id, folder)

    tops = _union([t.where("n = 1") for t in levels], ["base", "digest"])
    sizes = leaves.groupBy("base").agg(F.any_value("source").alias("source"), F.count("*").alias("leaves"))
    tops = tops.join(sizes, "base").withColumnRenamed("base", "source_base").withColumn("all", F.lit(0))
    sources = _placed(tops, "all", ["source"], f"{folder}/sources")
    above = _build_levels(sources, ABOVE, F.lit(None).cast("long"), folder)

    # The row between a source's own tree and the tree above hands a digest on unchanged.
    crossing = above[0].withColumns({"id": _node_id(F.col("source_base"), F.lit(ABOVE - 1)), "kids": F.lit(None).cast("binary")})
    nodes = _union([*levels[1:], crossing, *above[1:]], ["id", "parent", "slot", "kids", "leaves"])
    root = _union(above, ["n", "digest", "leaves"]).where("n = 1").select(F.lower(F.hex("digest")), "leaves").first()
    return Manifest(levels[0], nodes, above[0].select("source", F.col("source_base").alias("base"), F.col("digest").alias("subroot")),
                    *(root or (None, 0)))


def _climb(spark: SparkSession, starts: DataFrame, nodes: DataFrame, high: bool, path: str) -> DataFrame:
    """Every step of every row up through ``nodes``, by a recursive query."""
    query = _CLIMB.replace("HINT", "BROADCAST(n)" if high else "MERGE(n)").replace("HIGH", str(high))
    before = {name: spark.conf.get(name, None) for name in _CLIMB_SETTINGS}
    for name, value in _CLIMB_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        return _stored(spark.sql(query, starts=starts, nodes=nodes), path)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def verify_documents(manifest: Manifest, documents: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check each row of ``documents``, a later copy of the table, against the manifest.

    One row per row: ``doc_id``, the ``leaf`` that the manifest holds for it,
    ``subroot``, ``root``, ``proof`` (the digests beside its path, upwards),
    ``folded_root`` (where the row as it is now leads with them) and
    ``verified``.  A row is checked in the place of the leaf that equals it, or
    else of the first leaf with its id.  A row whose id the manifest lacks has
    no leaf and isn't verified.
    """
    spark = documents.sparkSession
    folder = job_dir(spark, "manifest-check")
    leaf = F.struct("base", "place", "parent", "slot", "digest")
    leaves = manifest.leaves.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(F.min(leaf).alias("same"))
    by_id = manifest.leaves.groupBy(F.col("doc_id").alias("_id")).agg(F.min(leaf).alias("first"))
    rows = documents.select("doc_id", row_digest(fields).alias("now"))
    rows = rows.join(leaves, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("now") == F.col("_digest")), "left").drop("_id", "_digest")
    rows = rows.join(by_id, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select("doc_id", "now", F.coalesce("same", "first").alias("leaf"))
    rows = _stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "now", "leaf.*"), f"{folder}/rows")

    most = manifest.size * LARGE_PART
    marks = F.broadcast(manifest.nodes.where(F.col("leaves") > most).select(F.col("id").alias("_large")))
    marked = lambda table: table.join(marks, F.col("parent") == F.col("_large"), "left").withColumn("high", F.col("_large").isNotNull()).drop("_large")
    starts = marked(rows.where("parent is not null")).select("row", F.lit(0).alias("step"), "parent", "slot", "high", F.col("now").alias("folded"))
    # Every step of the climb reads the nodes again, so they are stored as they are joined.
    nodes = _stored(marked(manifest.nodes), f"{folder}/nodes")
    low = _climb(spark, starts, nodes.where(F.col("leaves") <= most), False, f"{folder}/low")
    high = _climb(spark, low.where("high").drop("siblings"), nodes.where(F.col("leaves") > most), True, f"{folder}/high")

    proofs = low.unionByName(high).where("siblings <> X''").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("step", "siblings"))).alias("steps"))
    ends = low.unionByName(high).where("parent is null").select("row", F.lower(F.hex("folded")).alias("folded_root"))
    proof = F.transform(F.coalesce("steps", F.array().cast(proofs.schema["steps"].dataType)), lambda s: F.lower(F.hex(s["siblings"])))
    found = rows.join(ends, "row", "left").join(proofs, "row", "left").join(manifest.subroots.select("base", "subroot"), "base", "left")
    root = F.lit(manifest.root).cast("string")
    known = F.col("parent").isNotNull()
    return found.select(
        "doc_id", F.lower(F.hex("digest")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"), root.alias("root"),
        F.when(known, F.array_join(proof, "")).alias("proof"), "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
