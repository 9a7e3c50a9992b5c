"""Patterns of lines that no known layout fits, mined from the lines themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.session import checkpoint_root

#: Stands for a part that differs between the lines of a pattern.
VARYING = "<*>"
#: A place varies if lines that agree in all other places have this many different words there.
LEAST_WORDS = 3
#: Quoted texts, network addresses and clock times, long ids and numbers vary from line to line.
VARIES_ALWAYS = (
    (r'(?<!\S)"(?:[^"\\]++|\\.)*+"(?![^\s,\]}])', f'"{VARYING}"'),
    (r"(?<!\S)[0-9a-fA-F]*[:.][0-9a-fA-F:.]*[0-9a-fA-F](?!\S)", VARYING),
    (r"\b(?=[0-9a-fA-F-]*[0-9])[0-9a-fA-F-]{8,}\b", VARYING),
    (r"\d+", VARYING),
)


def mine_patterns(lines: DataFrame, group: str = "reason") -> DataFrame:
    """Merge lines into patterns of fixed and varying words.

    ``lines`` has ``line``, ``seen_at`` and a ``group`` within which patterns
    are formed.  Numbers, ids, addresses and quoted texts vary from the start, so the
    lines shrink to few templates before anything else happens.  Then, round by
    round, a place where ``LEAST_WORDS`` templates differ and nowhere else
    becomes a varying one.  Templates that agree but for one place are found by
    a hash of all other words, not by comparing them in pairs.

    Returns ``group, pattern, lines, first_seen, last_seen, example``; every
    line belongs to one pattern.  Missing lines have the pattern ``(none)`` and
    blank ones ``(blank)``.
    """
    checkpoint_root(lines.sparkSession)
    masked = F.col("line")
    for part, stand_in in VARIES_ALWAYS:
        masked = F.regexp_replace(masked, part, stand_in)
    words = F.filter(F.split(masked, r"\s+"), lambda w: w != "")
    merge = [F.sum("lines").alias("lines"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
             F.min("example").alias("example")]
    one = lines.select(F.col(group).alias("part"), words.alias("words"), F.lit(1).cast("long").alias("lines"),
                       F.col("seen_at").alias("first_seen"), F.col("seen_at").alias("last_seen"), F.col("line").alias("example"))
    templates = one.groupBy("part", "words").agg(*merge).checkpoint()
    before, now = None, templates.count()
    while now != before:
        placed = templates.filter("size(words) > 1").select("part", "words", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
        # All words but one: the combined hash without that word's own.
        rest = F.aggregate(F.transform("words", lambda w, k: F.xxhash64(k, w)), F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
        placed = placed.withColumn("rest", rest.bitwiseXOR(F.xxhash64("place", "word")))
        alike = ["part", "length", "place", "rest"]
        varying = placed.groupBy(*alike).agg(F.count(F.lit(1)).alias("different"), F.max(F.col("word") == VARYING).alias("known")).filter(
            (F.col("different") >= LEAST_WORDS) | (F.col("known") & (F.col("different") > 1)))
        places = placed.join(varying.select(*alike), alike).groupBy(F.col("part").alias("_part"), F.col("words").alias("_words")).agg(
            F.collect_set("place").alias("places"))
        opened = F.transform("words", lambda w, k: F.when(F.array_contains("places", k), VARYING).otherwise(w))
        templates = templates.join(places, F.col("part").eqNullSafe(F.col("_part")) & (F.col("words") == F.col("_words")), "left").withColumn(
            "words", F.when(F.col("places").isNull(), F.col("words")).otherwise(opened)).groupBy("part", "words").agg(*merge).checkpoint()
        before, now = now, templates.count()
    pattern = F.when(F.col("words").isNull(), "(none)").when(F.size("words") == 0, "(blank)").otherwise(F.array_join("words", " "))
    return templates.select(F.col("part").alias(group), pattern.alias("pattern"), "lines", "first_seen", "last_seen", "example")


def unknown_line_patterns(parsed: DataFrame) -> DataFrame:
    """Patterns of the topic records that are not readable log lines, by the reason why.

    ``parsed`` keeps ``payload``, ``log_line``, ``decode_failure`` and
    ``parse_failure``.  Bytes that are no text are shown with replacement
    characters.
    """
    unread = parsed.filter(F.col("kind") == "malformed").select(
        F.coalesce("decode_failure", "parse_failure").alias("reason"),
        F.coalesce("log_line", F.make_valid_utf8(F.col("payload").cast("string"))).alias("line"), F.col("broker_ts").alias("seen_at"))
    return mine_patterns(unread)
