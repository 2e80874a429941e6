"""Score document toxicity with a recurrent network over overlapping word windows."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.llm.blocks import Ragged, map_texts
from hearthplan.llm.corpus import (
    known_labels,
    settle,
    share,
    text_or_empty,
    unique_column_name,
)
from hearthplan.llm.toxicity_model import ToxicityModel, fit_model

THRESHOLD = 0.3
# Each distinct word is embedded once per block, so larger blocks cost less per word.
_BLOCK_BYTES = 2**21


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 2500,
    max_text_bytes: int = 16_000,
    window_words: int = 128,
    stride_words: int = 96,
    seed: int = 0,
) -> ToxicityModel:
    """Train the model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Training runs on the driver, on a hash-based sample of at most ``documents_per_label`` distinct texts
    per label, each no longer than ``max_text_bytes``. These limits do not apply to scoring.
    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. If either label
    has no text containing words, the model scores every text near zero.
    """
    if not 0 < stride_words <= window_words:
        raise ValueError(
            "Windows must leave no gaps: 0 < stride_words <= window_words."
        )
    valid_labels = settle(known_labels(labels, "toxic"))
    n_toxic, n_labelled = valid_labels.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()

    def sample_per_label(df: DataFrame, hash_column: str) -> DataFrame:
        clean, toxic = (
            df.filter(F.col("label") == label).orderBy(F.xxhash64(hash_column))
            for label in (0, 1)
        )
        return clean.limit(documents_per_label).union(toxic.limit(documents_per_label))

    texts = docs.select("doc_id", text_or_empty().alias("text")).filter(
        F.octet_length("text") <= max_text_bytes
    )
    labelled_df = texts.join(
        F.broadcast(sample_per_label(valid_labels, "doc_id")), "doc_id"
    )
    deduplicated_df = settle(
        labelled_df.groupBy("text").agg(F.max("label").alias("label"))
    )
    # Sort by text so near-duplicates are adjacent and usually land in the same fold.
    sample = sample_per_label(deduplicated_df, "text").toArrow().sort_by("text")
    base_rate = (n_toxic + 1) / (n_labelled + 2)
    sample_labels = sample["label"].to_numpy()
    return fit_model(
        Ragged.of_bytes(sample["text"]),
        sample_labels,
        base_rate,
        window_words,
        stride_words,
        seed,
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "toxicity"
) -> DataFrame:
    """Add each text's maximum toxicity probability (0 to 1) over its windows. Null and wordless texts score 0."""
    shared_model = share(docs.sparkSession, model)
    score = map_texts(
        text_or_empty(),
        lambda texts: pa.array(shared_model.value.scores(texts)),
        "double",
        _BLOCK_BYTES,
    )
    return docs.withColumn(column, score)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns."""
    score_column = unique_column_name(docs)
    return (
        with_toxicity(docs, model, score_column)
        .filter(F.col(score_column) < threshold)
        .drop(score_column)
    )
