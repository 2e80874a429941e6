"""A language-agnostic text quality classifier using logistic regression on document-level statistics."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.llm.blocks import (
    NON_WHITESPACE_MASK,
    Ragged,
    RollingHash,
    Words,
    map_texts,
)
from hearthplan.llm.recurrent import sigmoid

# All other bytes, such as those of accented letters, fall into one extra class.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"",
    string.punctuation,
]
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.argmax(
    [
        [*(chr(byte) in char_class for char_class in _CHAR_CLASSES), True]
        for byte in range(256)
    ],
    axis=1,
)
_SHORT_WORD_BYTES = 3
_REPETITION_NGRAM_SIZES = (1, 2, 4)

_RIDGE, _NEWTON_STEPS = 1.0, 25


def extract_text_features(text: Column | str) -> Column:
    """Return a feature vector for each text, or null if the text has no words.

    The features are the fractions of bytes in each character class, of short words, and of repeated word 1-, 2-
    and 4-grams; the square roots of those fractions; and the logs of the word count and mean bytes per word.
    """

    def compute_features(texts: Ragged) -> pa.Array:
        words = Words.of(texts, NON_WHITESPACE_MASK)
        n_texts = len(texts)
        word_hashes = words.hashed()
        text_idx = word_hashes.row_of_value
        n_words = np.maximum(word_hashes.lengths, 1)
        n_bytes = np.maximum(texts.lengths, 1)
        class_counts = np.bincount(
            texts.row_of_value * _N_CHAR_CLASSES
            + _BYTE_TO_CHAR_CLASS.take(texts.values),
            None,
            n_texts * _N_CHAR_CLASSES,
        )
        counts = [
            np.bincount(
                text_idx[words.spaced.lengths - 1 <= _SHORT_WORD_BYTES],
                minlength=n_texts,
            )
        ]
        rolling_hash = RollingHash(word_hashes.values)
        for ngram_size in _REPETITION_NGRAM_SIZES:
            starts = np.flatnonzero(word_hashes.fits(ngram_size))
            ngram_keys = np.sort(
                text_idx[starts] << 40
                | (rolling_hash.grams(ngram_size)[starts] >> 24).view(np.int64)
            )
            counts.append(
                np.bincount(
                    ngram_keys[1:][ngram_keys[1:] == ngram_keys[:-1]] >> 40,
                    minlength=n_texts,
                )
            )
        fractions = np.vstack(
            [
                class_counts.reshape(n_texts, _N_CHAR_CLASSES).T / n_bytes,
                np.array(counts) / n_words,
            ]
        )
        features = np.vstack(
            [fractions, np.sqrt(fractions), np.log(n_words), np.log(n_bytes / n_words)]
        ).T
        offsets = pa.array(np.arange(n_texts + 1) * features.shape[1], pa.int32())
        is_blank = pa.array(word_hashes.lengths == 0)
        return pa.ListArray.from_arrays(
            offsets, features.astype(np.float32).ravel(), mask=is_blank
        )

    return map_texts(text, compute_features, "array<float>")


@dataclass(frozen=True)
class Classifier:
    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    base_log_odds: float = 0.0  # Prior log odds of label 1 in the training data

    def evidence(self, features_col: str) -> Column:
        """Return the log-likelihood ratio of label 1 (predicted minus prior log odds), or null for null features."""
        terms = (
            weight * F.col(features_col)[index]
            for index, weight in enumerate(self.weights)
        )
        return F.when(
            F.col(features_col).isNotNull(),
            sum(terms, F.lit(self.intercept - self.base_log_odds)),
        )


def fit_classifier(df: DataFrame, max_training_rows: int) -> Classifier:
    """Fit a classifier on up to ``max_training_rows`` distinct rows with non-null ``features`` and a 0/1 ``label``."""
    examples = (
        df.select("features", "label")
        .filter("features IS NOT NULL AND label IS NOT NULL")
        .distinct()
    )
    sample = (
        examples.orderBy(F.xxhash64("features", "label"))
        .limit(max_training_rows)
        .toArrow()
    )
    if not len(sample):
        return Classifier()
    labels = sample["label"].to_numpy()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
        .astype(float)
    )
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(sample))])

    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T * (probs * (1 - probs) + 1e-4)
        ) @ design_matrix + _RIDGE * np.eye(len(coefs))
        coefs -= np.linalg.solve(
            hessian, design_matrix.T @ (probs - labels) + _RIDGE * coefs
        )
    weights = coefs[:-1] / scale
    base_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    return Classifier(
        tuple(weights.tolist()), float(coefs[-1] - weights @ mean), float(base_log_odds)
    )
