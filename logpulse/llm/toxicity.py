"""Toxicity categories by a chain of linear classifiers.

Categories are predicted one after the other.  Each model sees which telling
words a text has, and the probabilities of the categories before it.  While
training, those probabilities come from models that haven't seen the text
(out-of-fold), so later models learn how far they can trust them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.contamination import item_words
from logpulse.session import checkpoint_root

FOLDS = 3
#: So many words that tell most about the categories are features, common words among them.
MOST_WORDS = 400
#: Different texts that must have a word.
LEAST_TEXTS = 5
#: Words are features too, however rare, if a category has them this many standard deviations and times more often than chance.
LEAST_DEVIATIONS, LEAST_LIFT = 5, 3
#: Up to so many repeated texts are sent to every task instead of dealing out all texts.
FEW_COPIES = 500_000

#: Seed words that tell kinds of abuse apart where only one label, toxic, is given.
KINDS = {
    "insult": ["idiot", "moron", "stupid", "dumb", "fool", "imbecile", "clown", "loser", "jerk", "liar", "coward"],
    "contempt": ["scum", "trash", "garbage", "worthless", "pathetic", "disgusting", "vile", "filth", "vermin", "useless"],
}


@dataclass(frozen=True)
class Chain:
    """Fitted models by category, in order, over one vocabulary."""

    words: CountVectorizerModel
    models: dict[str, LogisticRegressionModel]


def _with_inputs(df: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["_present", *[f"_p_{c}" for c in earlier]], outputCol="_inputs").transform(df.drop("_inputs"))


def _predict(model: LogisticRegressionModel, df: DataFrame, category: str) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(f"_p_{category}", vector_to_array("_chance")[1]).drop("_chance", "_raw", "_class")


def telling_words(examples: DataFrame, categories: list[str]) -> list[str]:
    """Words whose presence changes a category's odds most, and all that point to one.

    Copies of a text count as one text together.
    """
    keyed = examples.withColumn("_text", F.xxhash64("_words"))
    copied = keyed.groupBy("_text").agg(F.count("*").alias("_copies")).where("_copies > 1").checkpoint()
    keyed = keyed.join(F.broadcast(copied) if copied.count() <= FEW_COPIES else copied, "_text", "left").withColumn(
        "_weight", 1 / F.coalesce("_copies", F.lit(1)))
    sums = [F.round(F.sum("_weight"), 6).alias("n"), *[F.round(F.sum(F.col(c) * F.col("_weight")), 6).alias(c) for c in categories]]
    total = keyed.agg(*sums).first()
    if not total["n"]:
        return []
    each = keyed.select(F.explode(F.array_distinct("_words")).alias("word"), "_weight", *categories)
    counts = each.groupBy("word").agg(*sums).where(F.col("n") >= LEAST_TEXTS)
    # Squared distance from the expected number of texts, in standard deviations.
    chance = lambda c: F.col("n") * (total[c] / total["n"])
    strength = lambda c: F.pow(F.col(c) - chance(c), F.lit(2)) / F.col("n")
    points = lambda c: (F.col(c) >= LEAST_TEXTS) & (F.col(c) >= LEAST_LIFT * chance(c)) & (F.col(c) - chance(c) >= LEAST_DEVIATIONS * F.sqrt(chance(c)))
    counts = counts.select("word", F.greatest(*[strength(c) for c in categories], F.lit(0.0)).alias("strength"),
                           F.greatest(*[points(c) for c in categories], F.lit(False)).alias("points")).checkpoint()
    best = counts.orderBy(F.desc("strength"), "word").limit(MOST_WORDS).select("word")
    return sorted({r.word for r in best.union(counts.where("points").select("word")).collect()})


def fit_chain(examples: DataFrame, categories: list[str]) -> Chain:
    """Fit on rows with ``doc_id``, ``text`` and a 0/1 column per category.

    The order of ``categories`` is that of the chain.  A category whose labels
    are all equal gets a constant model.
    """
    checkpoint_root(examples.sparkSession)
    rows = examples.select(
        F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(FOLDS)).alias("_fold"), item_words(F.col("text")).alias("_words"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in categories])
    # An empty vocabulary isn't allowed; no word is "".
    vocabulary = telling_words(rows, categories)
    words = CountVectorizerModel.from_vocabulary(vocabulary or [""], inputCol="_words", outputCol="_present").setBinary(True)
    rows = words.transform(rows).drop("_words").checkpoint()
    # Spark weighs the penalty against the mean loss; a fixed one would drown words that few of many texts have.
    penalty = min(0.0005, 1 / max(1, rows.count()))
    learner = lambda c: LogisticRegression(
        featuresCol="_inputs", labelCol=c, probabilityCol="_chance", rawPredictionCol="_raw", predictionCol="_class",
        regParam=penalty, standardization=False, maxIter=25, family="binomial")
    models: dict[str, LogisticRegressionModel] = {}
    for category in categories:
        rows = _with_inputs(rows, list(models))
        if category != categories[-1]:
            parts = []
            for fold in range(FOLDS):
                seen, unseen = rows.where(F.col("_fold") != fold), rows.where(F.col("_fold") == fold)
                parts.append(_predict(learner(category).fit(seen if not seen.isEmpty() else rows), unseen, category))
            models[category] = learner(category).fit(rows)
            rows = parts[0].union(parts[1]).union(parts[2]).checkpoint()
        else:
            models[category] = learner(category).fit(rows)
    return Chain(words, models)


def score_toxicity(documents: DataFrame, chain: Chain) -> DataFrame:
    """One row per row: ``doc_id`` and the probability of each category.

    Null and blank texts are scored as texts without any telling word.
    """
    scored = chain.words.transform(documents.select("doc_id", item_words(F.col("text")).alias("_words"))).drop("_words")
    done: list[str] = []
    for category, model in chain.models.items():
        scored = _predict(model, _with_inputs(scored, done), category)
        done.append(category)
    return scored.select("doc_id", *[F.col(f"_p_{c}").alias(c) for c in done])


def with_kinds(examples: DataFrame, toxic: str = "toxic") -> DataFrame:
    """Label toxic texts by kind of abuse: those that have one of the kind's seed words."""
    words = item_words(F.col("text"))
    return examples.withColumns({
        kind: ((F.col(toxic) == 1) & F.arrays_overlap(words, F.array(*map(F.lit, seeds)))).cast("int") for kind, seeds in KINDS.items()})
