"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the table directory. All stages except the
last preserve the input columns. Null and empty texts pass the filters and are treated as duplicates of each
other. Empty input produces empty output. See ``hearthplan/llm/README.md`` for details of the operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthplan.llm.decontamination import drop_contaminated
from hearthplan.llm.line_dedup import drop_repeated_chunks
from hearthplan.llm.packing import pack_documents
from hearthplan.llm.queries import default_tokenizer_file, build_toxicity_model
from hearthplan.llm.simhash import drop_near_duplicates
from hearthplan.llm.toxicity import drop_toxic
from hearthplan.sources.scratch import materialize
from hearthplan.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks seen earlier in the corpus, drop documents emptied as a result, and recompute n_chars."""
    return drop_repeated_chunks(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a 2,048-token sequence."""
    return pack_documents(docs, default_tokenizer_file()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
