"""Text quality classifier: a sparse ensemble of rules over text statistics.

Shallow decision trees are grown on labelled texts.  Every path from a root is
a rule, a conjunction of thresholds.  A logistic model with a lasso penalty
then gives most rules no weight, and the rest is compiled into one Spark column
expression, so that scoring a corpus is a single projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.quality_rules import text_statistics
from logpulse.session import checkpoint_root

#: Labelled texts used for fitting at most, chosen by a hash of their id.
MOST_EXAMPLES = 20_000

#: The statistics that rules test, as SQL over the counts of ``text_statistics``.
STATISTICS = {
    "word_count": "n_words",
    "mean_word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
    "stop_word_share": "n_stop_words / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "words_per_line": "n_words / n_lines",
}


@dataclass(frozen=True)
class Test:
    """One threshold: ``statistic <= bound``, or above it."""

    statistic: str
    below: bool
    bound: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value <= self.bound if self.below else value > self.bound


Rule = frozenset  # of tests that must all hold


@dataclass(frozen=True)
class RuleModel:
    """Weights of rules on the log-odds scale."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1, from the columns of ``statistics``."""
        parts = [F.when(_holds(rule), w).otherwise(0.0) for rule, w in self.weights.items()]
        total = reduce(Column.__add__, parts, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule) -> Column:
    return reduce(Column.__and__, [t.column() for t in sorted(rule, key=lambda t: (t.statistic, t.below, t.bound))])


def statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with the columns of ``STATISTICS``; a ratio without words or lines is 0."""
    counted = text_statistics(documents)
    ratio = lambda sql: F.coalesce(F.try_divide(*map(F.col, sql.split(" / "))), F.lit(0.0)) if "/" in sql else F.col(sql).cast("double")
    return counted.withColumns({name: ratio(sql) for name, sql in STATISTICS.items()})


def tree_rules(description: str) -> set[Rule]:
    """All paths of the trees that Spark's ``toDebugString`` describes."""
    names, path, rules = list(STATISTICS), [], set()
    for indent, feature, sign, bound in re.findall(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", description, re.M):
        path = [(i, t) for i, t in path if i < len(indent)] + [(len(indent), Test(names[int(feature)], sign == "<=", float(bound)))]
        rules.add(Rule(t for _, t in path))
    return rules


def fit_rules(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit a rule ensemble on rows with ``text`` and ``label`` (0 or 1).

    Rows without a label don't count.  Labels of one kind only, or none, give a
    model without rules that returns their share (0.5 without any).
    """
    checkpoint_root(examples.sparkSession)
    kept = examples.where("label in (0, 1)").select("text", F.col("label").cast("double").alias("_label"))
    rows = statistics(kept).select("_label", *STATISTICS).checkpoint()
    n, ones = rows.agg(F.count("*"), F.sum("_label")).first()
    if not n or ones in (0, n):
        return RuleModel(0.0 if not n else (1 if ones else -1) * 5.0, {})
    vectors = rows.withColumn("features", array_to_vector(F.array(*STATISTICS)))
    forest = RandomForestClassifier(labelCol="_label", numTrees=trees, maxDepth=depth, minInstancesPerNode=max(1, min(10, n // 50)), seed=11).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString), key=lambda r: sorted(map(str, r)))
    if not rules:
        return RuleModel(0.0, {})
    met = rows.select("_label", array_to_vector(F.array(*[F.when(_holds(r), 1.0).otherwise(0.0) for r in rules])).alias("features")).checkpoint()
    lasso = LogisticRegression(labelCol="_label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(met)
    return RuleModel(float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients) if w})


def labelled(documents: DataFrame, labels: DataFrame, label: str, allowed: Column | None = None) -> DataFrame:
    """At most ``MOST_EXAMPLES`` rows ``doc_id, text, label``, spread evenly by a hash of the id.

    ``allowed`` is a condition on ``doc_id`` that examples must meet.
    """
    marks = labels.select("doc_id", F.col(label).alias("label")).where("label is not null")
    if allowed is not None:
        marks = marks.where(allowed)
    chosen = marks.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES)
    # The bound makes the chosen ids small enough to broadcast, so no text is moved to find them.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score_quality(documents: DataFrame, model: RuleModel, threshold: float = 0.7) -> DataFrame:
    """Documents with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and blank texts are scored by statistics of 0.  Columns of
    ``documents`` with these names are replaced.
    """
    names = [c for c in documents.columns if c not in ("score", "predicted")]
    scored = statistics(documents.select("text", F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"))).select("_row", model.score().alias("score"))
    return scored.select("_row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
