"""Find benchmark passages in documents by winnowing.

Both sides keep, for each run of ``window`` words, the smallest hash among the
run's ``gram``-word pieces.  A document and a benchmark item that share the
run keep the same hash for it, so a join on these fingerprints finds every
document that may share one.  For those documents each hit is extended to the
whole run: all runs are compared.  About one position in five keeps a
fingerprint.  Items shorter than a run are one piece, looked up among all
pieces of that length.

Only built-in functions run.  Benchmarks have few words against a corpus, so
their fingerprints are broadcast up to a checked size and joined by shuffling
beyond it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.tokens import NO_ID, evaluate_once
from logpulse.session import checkpoint_root

#: So many benchmark fingerprints are broadcast at most, about 50 MB.
MOST_BROADCAST = 1_000_000


def item_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and any non-ASCII characters, with A-Z made small."""
    capitals = "".join(map(chr, range(65, 91)))
    between = "".join(map(chr, [*range(1, 48), *range(58, 65), *range(91, 97), *range(123, 128)]))
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\0"), F.lit(" "))
    return F.array_remove(F.split(F.translate(text, capitals + between, capitals.lower() + " " * len(between)), " "), "")


def _pieces(words: str, size: int) -> Column:
    """Hashes of the ``size`` words from each word on."""
    w = F.col(words)
    return F.transform(F.slice(w, 1, F.greatest(F.size(w) - size + 1, F.lit(0))),
                       lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)]))


def _winnow(hashes: str, span: int) -> Column:
    """The distinct minima over all runs of ``span`` hashes."""
    h = F.col(hashes)
    return F.array_distinct(F.transform(F.slice(h, 1, F.greatest(F.size(h) - span + 1, F.lit(0))),
                                        lambda x, i: F.least(x, *[F.get(h, i + k) for k in range(1, span)])))


def _fingerprints(df: DataFrame, window: int, gram: int, short: list[int]) -> DataFrame:
    """Add ``_prints``: winnowed hashes, and all pieces of each length in ``short``."""
    df = evaluate_once(df, _grams=_pieces("_words", gram))
    parts = [_winnow("_grams", window - gram + 1), *[F.array_distinct(_pieces("_words", n)) for n in short]]
    return df.withColumn("_prints", reduce(F.array_union, parts)).drop("_grams")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, gram: int = 5, percent: int = 5) -> DataFrame:
    """What each document shares with the benchmark's items, a row for each row.

    ``doc_id``; ``text_key``: a hash of the text; ``n_words``: words of the text; ``n_hit``: words inside a run of
    ``window`` consecutive words (for a shorter item, all its words) that an
    item has too; ``items``: ids of those items as sorted strings;
    ``contaminated``: at least one word and ``percent`` percent are hit.
    Null and blank texts have no words and no hits, on either side.  Repeated
    rows each keep their row.
    """
    checkpoint_root(documents.sparkSession)
    items = evaluate_once(benchmark.select(F.col("item_id").cast("string").alias("item"), "text"), _words=item_words(F.col("text")))
    items = items.where("size(_words) > 0").withColumn("size", F.least(F.size("_words"), F.lit(window))).drop("text").checkpoint()
    short = sorted(r.size for r in items.select("size").where(F.col("size") < window).distinct().collect())
    prints = _fingerprints(items, window, gram, short).select(F.explode("_prints").alias("print")).distinct()
    runs = reduce(DataFrame.union, [
        items.where(F.col("size") == n).select("item", F.explode(F.array_distinct(_pieces("_words", n))).alias("run"), F.lit(n).alias("size"))
        for n in [*short, window]])
    held = lambda table, rows: F.broadcast(table) if rows <= MOST_BROADCAST else table
    n_words = items.agg(F.sum(F.size("_words"))).first()[0] or 0  # no item has more runs than words

    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.xxhash64("text").alias("_key"), "text")
    split = evaluate_once(texts, _words=item_words(F.col("text")))
    printed = _fingerprints(split, window, gram, short).select(
        "_id", "_key", F.size("_words").cast("long").alias("n_words"), "_prints").checkpoint()
    marked = (printed.select("_id", "_key", F.explode("_prints").alias("print"))
              .join(held(prints, prints.count()), "print", "left_semi").select("_id", "_key").distinct())
    again = evaluate_once(texts.join(marked, ["_id", "_key"], "left_semi").dropDuplicates(["_id", "_key"]), _words=item_words(F.col("text")))
    places = reduce(DataFrame.union, [
        again.select("_id", "_key", F.posexplode(_pieces("_words", n)).alias("place", "run"), F.lit(n).alias("size")) for n in [*short, window]])
    hits = places.join(held(runs, n_words), ["run", "size"]).groupBy("_id", "_key").agg(
        F.sort_array(F.collect_set(F.struct("place", "size"))).alias("_hits"), F.sort_array(F.collect_set("item")).alias("items"))
    # Words covered so far reach up to the furthest end of the runs before.
    reach = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("_hits", reach, lambda a, x: F.struct(
        F.greatest(a["end"], x["place"] + x["size"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), x["place"] + x["size"] - F.greatest(a["end"], x["place"]))).alias("n")))["n"]
    hits = hits.select("_id", "_key", covered.alias("n_hit"), "items")
    out = printed.join(hits, ["_id", "_key"], "left").select(
        F.nullif("_id", F.lit(NO_ID)).alias("doc_id"), F.col("_key").alias("text_key"), "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
