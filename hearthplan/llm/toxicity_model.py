"""Feature extraction, scoring and training for the recurrent toxicity model, using document-level labels.

Each word has two input channels: the whole word, and its character n-grams, which generalize to unseen words.
Each channel provides a learned embedding of hashed features and the *polarity* of those features towards toxic
documents, a smoothed log-count ratio (Wang and Manning, 2012) that works well with few labels.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from hearthplan.llm.blocks import (
    Ragged,
    RollingHash,
    Words,
    lengths_to_offsets,
    concat_ranges,
)
from hearthplan.llm.recurrent import Adam, Weights, forward, init_weights, sigmoid

_WORD_BITS = 20
_GRAM_BITS = 20
_EMBEDDING_BITS = 15
_NGRAM_BYTES = (4, 6, 8)
_EMBEDDING_SIZE, _HIDDEN_SIZE = 6, 8
_N_POLARITY_FEATURES = 3
_N_INPUTS = 2 * _EMBEDDING_SIZE + _N_POLARITY_FEATURES
_PADDING = -1
_WINDOW_BATCH_SIZE = 256

# Controls how strongly the polarity of rare features is shrunk towards zero.
_POLARITY_SMOOTHING = 6.0
_FOLDS = 5
_PASSES, _STEPS_PER_PASS, _BATCH = 4, 50, 64
_RATE, _EMBEDDING_RATE = 0.03, 0.3
# Fraction of training windows whose words are treated as unseen, so the network also learns from n-grams.
_WORD_DROPOUT = 0.15


@dataclass(frozen=True)
class Vocabulary:
    """Texts encoded as word ids, with the hashed features of each distinct word."""

    tokens: Ragged  # one row per text
    word_features: np.ndarray  # one value per distinct word
    gram_features: Ragged  # one row per distinct word

    @classmethod
    def of(cls, texts: Ragged) -> "Vocabulary":
        words = Words.of(texts)
        hashes = [
            RollingHash(b.values).spans(b.offsets[:-1], b.offsets[1:])
            for _, b in words.spaced.blocks()
        ]
        tokens, unique_hashes = pd.factorize(
            np.concatenate([np.zeros(0, np.uint64), *hashes])
        )
        word_positions = np.empty(len(unique_hashes), np.int64)
        word_positions[tokens] = np.arange(len(tokens))
        word_bytes = words.spaced.cut(
            words.spaced.offsets[word_positions], words.spaced.lengths[word_positions]
        )
        ngrams = np.concatenate(
            [
                np.zeros(0, np.int32),
                *(_char_ngrams(block) for _, block in word_bytes.blocks()),
            ]
        )
        word_features = (unique_hashes >> (64 - _WORD_BITS)).astype(np.int32)
        return cls(
            Ragged(tokens, words.offsets),
            word_features,
            Ragged(ngrams, word_bytes.offsets * len(_NGRAM_BYTES)),
        )

    def grams_of(self, word_ids: np.ndarray) -> Ragged:
        offsets = self.gram_features.offsets
        return self.gram_features.cut(
            offsets[word_ids], offsets[word_ids + 1] - offsets[word_ids]
        )


def _char_ngrams(word_bytes: Ragged) -> np.ndarray:
    """Hash the n-grams starting at each word's leading space and at each byte, truncated at its trailing space."""
    hasher = RollingHash(np.append(np.uint8(ord(" ")), word_bytes.values))
    starts, word_ends = np.arange(len(word_bytes.values)), np.repeat(
        word_bytes.offsets[1:] + 1, word_bytes.lengths
    )
    # Avoid one- and two-letter suffixes, which would associate a word with every insult that has the same ending.
    word_starts = np.repeat(word_bytes.offsets[:-1], word_bytes.lengths)
    starts = np.maximum(np.minimum(starts, word_ends - min(_NGRAM_BYTES)), word_starts)
    hashes = [
        hasher.spans(starts, np.minimum(starts + size, word_ends)) >> 33
        for size in _NGRAM_BYTES
    ]
    return np.stack(hashes, axis=1, dtype=np.int32, casting="unsafe").ravel()


def _ngram_slots(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's slot in two hash tables.

    Lookups use the lower polarity, so a single collision cannot make a word look toxic.
    """
    return ngrams & (2**_GRAM_BITS - 1), ngrams >> (31 - _GRAM_BITS)


@dataclass(frozen=True)
class Windows:
    """Overlapping windows that cover every word of every text. The last window is aligned to the end of its text."""

    tokens: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: (
        np.ndarray
    )  # text ``i`` has the windows from ``offsets[i]`` to ``offsets[i + 1]``

    @classmethod
    def of(cls, tokens: Ragged, width: int, stride: int) -> "Windows":
        max_starts = np.maximum(tokens.lengths - width, 0)
        counts = np.where(tokens.lengths > 0, 1 - (-max_starts // stride), 0)
        text_ids = np.repeat(np.arange(len(tokens)), counts)
        starts = tokens.offsets[text_ids] + np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * stride, max_starts[text_ids]
        )
        return cls(
            tokens.values,
            starts,
            np.minimum(tokens.lengths, width)[text_ids],
            lengths_to_offsets(counts),
        )

    def padded(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the padded word ids of the given windows, with shape (step, window)."""
        steps = np.arange(self.lengths[window_ids].max())[:, None]
        word_ids = self.tokens.take(self.starts[window_ids] + steps, mode="clip")
        return np.where(steps < self.lengths[window_ids], word_ids, _PADDING)

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the highest-valued window for each text that has windows."""
        counts = np.diff(self.offsets)
        return np.lexsort([-values, np.repeat(np.arange(len(counts)), counts)])[
            self.offsets[:-1][counts > 0]
        ]


@dataclass(frozen=True)
class Leans:
    """Feature polarities: how much each feature raises the log odds that a document is toxic."""

    of_words: np.ndarray
    of_grams: np.ndarray
    familiarity: (
        np.ndarray
    )  # 0 for unseen words, approaching 1 for frequent ones; separates unknown from non-toxic

    @classmethod
    def from_counts(
        cls, vocabulary: Vocabulary, clean_counts: np.ndarray, toxic_counts: np.ndarray
    ) -> "Leans":
        """Compute polarities from each word's document frequency in the clean and toxic classes."""
        toxic_rate = float(
            (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
        )
        smoothing = _POLARITY_SMOOTHING / toxic_rate**0.5
        ngrams = vocabulary.gram_features

        def sum_by_feature(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ngram_counts = np.zeros((2, 2**_GRAM_BITS), np.float32)
            for rows, block in ngrams.blocks():
                for table, slots in zip(ngram_counts, _ngram_slots(block.values)):
                    np.add.at(
                        table,
                        slots,
                        counts[rows].astype(np.float32).repeat(block.lengths),
                    )
            return (
                np.bincount(vocabulary.word_features, counts, 2**_WORD_BITS).astype(
                    np.float32
                ),
                ngram_counts,
            )

        def compute_polarity(n_clean: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
            return np.maximum(
                np.log(
                    (n_toxic / toxic_rate + smoothing)
                    / (n_clean / (1 - toxic_rate) + smoothing)
                ),
                0,
            )

        word_counts, ngram_counts = zip(
            sum_by_feature(clean_counts), sum_by_feature(toxic_counts)
        )
        return cls(
            compute_polarity(*word_counts),
            compute_polarity(*ngram_counts),
            sum(word_counts) / (sum(word_counts) + 1),
        )

    def per_word(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return the polarity, familiarity and maximum n-gram polarity of each distinct word."""
        word_features = vocabulary.word_features
        ngrams = vocabulary.gram_features
        max_polarities = np.empty(len(word_features), np.float32)
        for rows, block in ngrams.blocks():
            polarities = np.minimum(
                *map(np.take, self.of_grams, _ngram_slots(block.values))
            )
            max_polarities[rows] = np.maximum.reduceat(polarities, block.offsets[:-1])
        return np.column_stack(
            [
                self.of_words.take(word_features),
                self.familiarity.take(word_features),
                max_polarities,
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with a fixed size of about 18 MB, regardless of the training data."""

    window_words: int
    stride_words: int
    leans: Leans
    word_embeddings: np.ndarray
    gram_embeddings: np.ndarray
    network: Weights

    def scores(self, texts: Ragged) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows, or zero if it has no words."""
        vocabulary = Vocabulary.of(texts)
        windows = Windows.of(vocabulary.tokens, self.window_words, self.stride_words)
        embeddings = self.embed(vocabulary.word_features, vocabulary.gram_features)
        inputs = np.hstack([embeddings, self.leans.per_word(vocabulary)])
        logits = self.logits(inputs, windows, np.arange(len(windows.starts)))
        scores = np.zeros(len(texts))
        scores[vocabulary.tokens.lengths > 0] = sigmoid(logits[windows.highest(logits)])
        return scores

    def embed(self, word_features: np.ndarray, gram_features: Ragged) -> np.ndarray:
        """Concatenate each word's embedding with the mean of its n-gram embeddings."""
        ngram_means = np.empty((len(word_features), _EMBEDDING_SIZE), np.float32)
        for rows, ngrams in gram_features.blocks():
            vectors = self.gram_embeddings.take(_embedding_row(ngrams.values), axis=0)
            ngram_means[rows] = (
                np.add.reduceat(vectors, ngrams.offsets[:-1]) / ngrams.lengths[:, None]
            )
        return np.hstack(
            [
                self.word_embeddings.take(_embedding_row(word_features), axis=0),
                ngram_means,
            ]
        )

    def logits(
        self, inputs: np.ndarray, windows: Windows, window_ids: np.ndarray
    ) -> np.ndarray:
        """Compute a logit for each given window from per-word inputs, batching windows of similar length."""
        logits = np.empty(len(window_ids))
        length_order = np.argsort(windows.lengths[window_ids], kind="stable")
        for start in range(0, len(window_ids), _WINDOW_BATCH_SIZE):
            batch = length_order[start : start + _WINDOW_BATCH_SIZE]
            word_ids = windows.padded(window_ids[batch])
            logits[batch] = forward(
                self.network, inputs.take(word_ids, axis=0).mT, word_ids != _PADDING
            )[0]
        return logits


def _embedding_row(features: np.ndarray) -> np.ndarray:
    return features & (2**_EMBEDDING_BITS - 1)


def fit_model(
    texts: Ragged,
    labels: np.ndarray,
    base_rate: float,
    window_words: int,
    stride_words: int,
    seed: int,
) -> ToxicityModel:
    """Train on texts with 0/1 labels, where ``base_rate`` is the fraction of the corpus that is toxic.

    Labels apply to documents, not windows (multiple-instance learning), so each pass trains on each
    document's current highest-scoring window. Training polarities are computed out of fold to match what
    unseen documents will get; otherwise target leakage would make the network rely on them too heavily.
    """
    rng = np.random.default_rng(seed)
    vocabulary = Vocabulary.of(texts)
    windows = Windows.of(vocabulary.tokens, window_words, stride_words)
    text_folds = np.arange(len(texts)) * _FOLDS // max(len(texts), 1)
    counts = _document_counts(vocabulary, 2 * text_folds + labels).reshape(
        _FOLDS, 2, -1
    )
    model = ToxicityModel(
        window_words,
        stride_words,
        Leans.from_counts(vocabulary, *counts.sum(axis=0)),
        *rng.normal(0, 0.01, (2, 2**_EMBEDDING_BITS, _EMBEDDING_SIZE)).astype(
            np.float32
        ),
        init_weights(_N_INPUTS, _HIDDEN_SIZE, rng),
    )
    window_folds = np.repeat(text_folds, np.diff(windows.offsets))
    labels = labels[vocabulary.tokens.lengths > 0]
    if len(np.unique(labels)) < 2:
        model.network["output"][:], model.network["output_bias"][:] = 0, -20
        return model

    polarities = np.stack(
        [
            Leans.from_counts(vocabulary, *counts.sum(axis=0) - held_out).per_word(
                vocabulary
            )
            for held_out in counts
        ]
    )
    # The network is untrained on the first pass, so rank windows by word polarity instead.
    word_scores = polarities.sum(axis=-1) ** 4
    cumulative_scores = np.append(
        0,
        np.cumsum(
            word_scores[text_folds.repeat(vocabulary.tokens.lengths), windows.tokens],
            dtype=float,
        ),
    )
    window_scores = (
        cumulative_scores[windows.starts + windows.lengths]
        - cumulative_scores[windows.starts]
    )
    rows_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    optimizer = Adam(model.network)
    for pass_index in range(_PASSES):
        if pass_index:
            embeddings = model.embed(vocabulary.word_features, vocabulary.gram_features)
            for fold in range(_FOLDS):
                window_ids = np.flatnonzero(window_folds == fold)
                window_scores[window_ids] = model.logits(
                    np.hstack([embeddings, polarities[fold]]), windows, window_ids
                )
        top_windows = windows.highest(window_scores)
        for _ in range(_STEPS_PER_PASS):
            batch = np.concatenate(
                [rng.choice(rows, _BATCH // 2) for rows in rows_by_label]
            )
            word_ids = windows.padded(top_windows[batch])
            batch_polarities = polarities[window_folds[top_windows[batch]], word_ids]
            batch_polarities[:, rng.random(_BATCH) < _WORD_DROPOUT, :-1] = 0
            _train_step(
                model,
                optimizer,
                vocabulary,
                word_ids,
                batch_polarities,
                labels[batch],
                1 - pass_index / _PASSES,
            )
    # Batches were class-balanced, so correct the bias for the corpus base rate.
    model.network["output_bias"] += np.log(base_rate / (1 - base_rate))
    return model


def _document_counts(vocabulary: Vocabulary, group_ids: np.ndarray) -> np.ndarray:
    """Return each word's document frequency per group, with shape (group, word)."""
    n_words = len(vocabulary.word_features)
    counts = np.zeros((2 * _FOLDS, n_words), np.int32)
    for tokens, group_id in zip(
        np.split(vocabulary.tokens.values, vocabulary.tokens.offsets[1:-1]), group_ids
    ):
        counts[group_id, tokens] += 1
    return counts


def _train_step(
    model: ToxicityModel,
    optimizer: Adam,
    vocabulary: Vocabulary,
    word_ids: np.ndarray,
    polarities: np.ndarray,
    labels: np.ndarray,
    lr_scale: float,
) -> None:
    """Take one gradient step on the log loss. Embeddings use plain SGD so rare features get only small updates."""
    unique_ids, inverse = np.unique(np.maximum(word_ids, 0), return_inverse=True)
    word_features = vocabulary.word_features[unique_ids]
    ngrams = vocabulary.grams_of(unique_ids)
    inputs = np.concatenate(
        [model.embed(word_features, ngrams)[inverse], polarities], axis=-1
    )
    logits, backward = forward(model.network, inputs.mT, word_ids != _PADDING)
    gradients, d_inputs = backward((sigmoid(logits) - labels) / len(labels))
    optimizer.step(gradients, lr_scale * _RATE)

    word_rows = _embedding_row(word_features)
    ngram_rows = _embedding_row(ngrams.values)
    n_rows = 2**_EMBEDDING_BITS
    for dim in range(_EMBEDDING_SIZE):
        d_word, d_ngram_mean = (
            lr_scale
            * _EMBEDDING_RATE
            * np.bincount(inverse.ravel(), d_inputs[:, dim + channel_offset].ravel())
            for channel_offset in (0, _EMBEDDING_SIZE)
        )
        model.word_embeddings[:, dim] -= np.bincount(word_rows, d_word, n_rows)
        d_ngrams = np.repeat(d_ngram_mean / ngrams.lengths, ngrams.lengths)
        model.gram_embeddings[:, dim] -= np.bincount(ngram_rows, d_ngrams, n_rows)
