"""Rule-based quality filter: a table of thresholds over simple text statistics.

``text_statistics`` computes the statistics of whole texts with built-in SQL
functions, each once per row.  ``RULES`` gives each ratio its allowed range;
``apply_rules`` compiles such a table into one projection with the names of
the rules that failed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.tokens import count_characters, evaluate_once, whole_row, words

SYMBOLS = "#*$%&|<>"
#: Very common words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "for", "it", "on", "as", "are", "was",
    "der", "die", "das", "und", "ist", "von", "zu", "den", "mit", "nicht", "ein", "eine", "auf", "für", "dem",
    "le", "la", "les", "et", "des", "un", "une", "du", "est", "que", "pour", "dans", "qui", "par", "sur",
    "el", "los", "las", "y", "de", "en", "se", "por", "con", "para", "no", "su", "al", "del", "lo",
]

#: Short hashes stand above a place of 31 bits, so that differences fit in 64.
SHIFT = 1 << 31

#: (rule, value as SQL over the statistics, least, most); None: no bound.
RULES: list[tuple[str, str, float | None, float | None]] = [
    ("mean_word_length", "word_chars / n_words", 2.0, 15.0),
    ("symbols_per_word", "n_symbols / n_words", None, 0.1),
    ("stop_word_share", "n_stop_words / n_words", 0.02, None),
    ("duplicate_lines", "n_dup_lines / n_lines", None, 0.5),
    ("exclamations_per_word", "n_exclamations / n_words", None, 0.2),
]


def _covered(places: Column, width: int) -> Column:
    """How many positions the windows of ``width`` from these ascending places cover."""
    gaps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(width)), F.lit(width)))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add counts over the words and lines of ``text``; null has none of either.

    ``n_repeat_words`` counts the words inside three-word windows that the
    text has more than once.  A sort of short hashes with their places within
    the row finds the few windows that may repeat; long hashes confirm them.
    """
    text = F.coalesce("text", F.lit(""))
    df = evaluate_once(documents, _words=words(F.col("text")), _lines=F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    w = F.col("_words")
    triple = lambda hashed, x, i: hashed(x, F.get(w, i + 1), F.get(w, i + 2))
    starts = F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0)))
    df = evaluate_once(df, _short=F.sort_array(F.transform(starts, lambda x, i: triple(F.hash, x, i).cast("long") * SHIFT + i)))
    s = F.col("_short")
    near = F.filter(s, lambda x, i: (F.get(s, i + 1) - x < SHIFT) | (x - F.get(s, i - 1) < SHIFT))
    place = lambda x: F.pmod(x, F.lit(SHIFT)).cast("int")
    df = evaluate_once(df, _long=F.sort_array(F.transform(near, lambda x: F.struct(
        triple(F.xxhash64, F.get(w, place(x)), place(x)).alias("hash"), place(x).alias("place")))))
    t = F.col("_long")
    again = F.filter(t, lambda x, i: (F.get(t, i + 1)["hash"] == x["hash"]) | (F.get(t, i - 1)["hash"] == x["hash"]))
    df = evaluate_once(df, _places=F.sort_array(F.transform(again, lambda x: x["place"])))
    return df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count_characters(text, SYMBOLS),
        "n_exclamations": count_characters(text, "!"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _covered(F.col("_places"), 3),
        "n_stop_words": F.size(F.filter(w, lambda x: x.isin(STOP_WORDS + [x.capitalize() for x in STOP_WORDS]))).cast("long"),
    }).drop("_words", "_lines", "_short", "_long", "_places")


def apply_rules(statistics: DataFrame, rules: Iterable[tuple] = RULES) -> DataFrame:
    """Add ``failed_rules``: the names of the rules whose range the row leaves, in table order.

    A ratio without a value (no words, no lines) fails no rule.
    """
    failed = []
    for name, value, least, most in rules:
        x = F.try_divide(*(F.expr(part) for part in value.split(" / ")))
        outside = F.lit(False)
        if least is not None:
            outside |= x < least
        if most is not None:
            outside |= x > most
        failed.append(F.when(outside, F.lit(name)))
    return statistics.withColumn("failed_rules", F.array_compact(F.array(*failed)))


def judge_quality(documents: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Documents with their statistics, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` marks texts of under ``least_words`` words, or with over
    ``most_repeated`` percent of their words in repeated three-word windows.
    Null and blank texts fail it.  ``kept`` needs that and every rule to pass.
    Columns of ``documents`` named like a result column are replaced.
    """
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    results = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words",
               "failed_rules", "base_failed", "kept")
    judged = apply_rules(text_statistics(documents.select("text", whole_row(documents, results)))).withColumn("base_failed", base)
    return judged.select("_row.*", *results[:-1]).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
