"""Run each operator on the full tables in a directory: ``documents``, plus ``labels`` or ``benchmark`` as needed."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthplan.llm.decontamination import with_contamination
from hearthplan.llm.license_rules import RULES
from hearthplan.llm.licenses import scan_licenses
from hearthplan.llm.line_dedup import remove_repeated_chunks
from hearthplan.llm.packing import pack_documents
from hearthplan.llm.quality import score_quality
from hearthplan.llm.simhash import near_duplicate_groups
from hearthplan.llm.substring_dedup import remove_repeated_substrings
from hearthplan.llm.toxicity import THRESHOLD, train_toxicity, with_toxicity
from hearthplan.llm.toxicity_model import ToxicityModel
from hearthplan.sources.tables import read_table

# The license report counts every occurrence of these phrases, even if a longer match suppresses it.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Flag a deterministic 25% of document ids as held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents in ``data_dir``, excluding the holdout set."""
    return train_toxicity(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE tokenizer (50,257 tokens) under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction at the default threshold, and holdout flag."""
    scored = with_toxicity(
        _read_documents(spark, data_dir), build_toxicity_model(spark, data_dir), "score"
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines seen earlier in the corpus and return each document's text with removal counts."""
    return remove_repeated_chunks(_read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, plus the count and first and last positions of base phrase matches."""
    base_rule_indices = [
        rule_idx for rule_idx, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_indices)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], "licenses")).alias("labels"),
        F.greatest("confidence", F.array_max(base_detections["confidence"])).alias(
            "score"
        ),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item and report each one's best-covered item."""
    return with_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. Documents have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    training_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return score_quality(
        read_table(spark, data_dir, "documents"),
        training_labels,
        F.col("source"),
        F.col("lang"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining text."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(_read_documents(spark, data_dir), default_tokenizer_file())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
