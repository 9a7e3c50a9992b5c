"""Prepare a text collection for training: filter, de-duplicate, decontaminate, anonymise, mix.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before kept and returns those it keeps, with the same columns; the last adds
each document's place in the mixture.  ``run`` writes every step's result
under the session's checkpoint folder and reads it again for the next one, so
a lost executor costs one step's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.contamination import find_contamination
from logpulse.llm.mixing import mix_sources
from logpulse.llm.near_duplicates import near_duplicates
from logpulse.llm.pseudonyms import pseudonymise
from logpulse.llm.quality_model import fit_rules, labelled, score_quality
from logpulse.llm.queries import held_out, pseudonym_key
from logpulse.session import job_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all, if the labels taught it no rule to tell them apart."""
    model = fit_rules(labelled(docs, _table(spark, sf_dir, "labels"), "quality", ~held_out()))
    if not model.weights:
        return docs
    return score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def _with_key(docs: DataFrame) -> DataFrame:
    """Each row whole, as ``row``, with what tells it apart, so that no column of its own can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each that is repeated.

    Texts that are missing or without words have no near duplicates and stay.
    """
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = _with_key(docs).join(kept, F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
    return rows.dropDuplicates(["id", "key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a noticeable share of benchmark passages; missing and empty texts stay."""
    found = find_contamination(docs, _table(spark, sf_dir, "benchmark")).where("contaminated")
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).distinct()
    clean = _with_key(docs).join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("found_key")), "left_anti")
    return clean.select("row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data under pseudonyms."""
    return pseudonymise(docs, pseudonym_key(spark)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their place in a mixture of sources at target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("source mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = _table(spark, sf_dir, "documents")
    folder = job_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
