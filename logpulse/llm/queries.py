"""Ready-made jobs ``job(spark, folder)`` over stored text tables, at production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.contamination import find_contamination
from logpulse.llm.fingerprints import similar_fingerprints
from logpulse.llm.licences import scan_licences
from logpulse.llm.mixing import mix_sources
from logpulse.llm.near_duplicates import near_duplicates
from logpulse.llm.pseudonyms import pseudonymise
from logpulse.llm.quality_model import fit_rules, labelled, score_quality
from logpulse.llm.quality_rules import judge_quality
from logpulse.llm.repeated_windows import remove_repeats
from logpulse.llm.shared_passages import shared_passages
from logpulse.llm.token_alignment import align_tokens
from logpulse.llm.toxicity import KINDS, fit_chain, score_toxicity, with_kinds

#: Names the setting that holds the secret key of pseudonyms.
KEY_SETTING = "spark.logpulse.pseudonymKey"


def held_out() -> Column:
    """A fixed quarter of all ids, kept from training to measure models on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key from the session's settings, or a random one, whose pseudonyms nobody can reverse."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the statistics behind it."""
    judged = judge_quality(_read(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(_read(spark, folder, "documents"), percent=85, shingle_words=3)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents are, or state in a line of their own."""
    return scan_licences(_read(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once 20-word windows found earlier are removed, as a digest."""
    cut = remove_repeats(_read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document comes in a mixture that lifts small sources."""
    return mix_sources(_read(spark, folder, "documents")).select("doc_id", "source", "share", "source_block", "slot", "in_mix")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = find_contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def personal_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with e-mail addresses, numbers, dates and secrets under pseudonyms.

    The key comes from the session setting ``spark.logpulse.pseudonymKey``;
    without it, pseudonyms hold for this run only.
    """
    return pseudonymise(_read(spark, folder, "documents").select("doc_id", "text"), pseudonym_key(spark))


def shared_passage_list(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that stand in several documents."""
    return shared_passages(_read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of insult, contempt and any toxicity for each document."""
    documents = _read(spark, folder, "documents")
    examples = labelled(documents, _read(spark, folder, "labels"), "toxic").withColumnRenamed("label", "toxic")
    chain = fit_chain(with_kinds(examples), [*KINDS, "toxic"])
    scores = score_toxicity(documents, chain)
    return scores.select("doc_id", "insult", "contempt", F.col("toxic").alias("toxicity"), (F.col("toxic") >= 0.5).alias("toxic"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality model's verdict on each document; a quarter of the ids is held out from training."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    model = fit_rules(labelled(documents, _read(spark, folder, "labels"), "quality", ~held_out()))
    return score_quality(documents, model).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in three bits at most."""
    return similar_fingerprints(_read(spark, folder, "documents"))


def tokenizer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level tokenizer and a sentence piece model cut each document, side by side.

    Both are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    files = os.environ["TOKENIZER_DIR"].rstrip("/")
    aligned = align_tokens(_read(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model", digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
