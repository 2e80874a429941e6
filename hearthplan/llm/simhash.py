"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints with a small Hamming distance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearthplan.llm.anchors import build_hamming_edges
from hearthplan.llm.blocks import (
    NON_WHITESPACE_MASK,
    Ragged,
    Words,
    map_texts,
    concat_ranges,
)
from hearthplan.llm.corpus import (
    unique_row_key,
    settle,
    text_or_empty,
    unique_column_name,
)
from hearthplan.operators.graphs import with_component
from hearthplan.operators.ordered import first_row_per_group
from hearthplan.operators.skew import lookup_join

_SEED = 42
_BITS_OF_NIBBLE = (np.arange(16)[:, None] >> np.arange(4)) & 1


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of each text as a long.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. Words are split on ASCII
    whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a single shingle.
    Null texts and texts without words have fingerprint zero.
    """

    def compute_fingerprints(texts: Ragged) -> pa.Array:
        words = Words.of(texts, NON_WHITESPACE_MASK)
        n_words = np.diff(words.offsets)
        widths = np.minimum(n_words, shingle_words)
        n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
        first_word = concat_ranges(words.offsets[:-1], n_shingles)
        text_idx = np.repeat(np.arange(len(texts)), n_shingles)
        starts = words.spaced.offsets[first_word]
        ends = words.spaced.offsets[first_word + widths[text_idx]] - 1
        word_bytes = words.spaced.values.tobytes()
        shingle_spans = zip(memoryview(starts), memoryview(ends))
        hashes = np.fromiter(
            (
                xxh64_intdigest(word_bytes[start:end], _SEED)
                for start, end in shingle_spans
            ),
            np.uint64,
        )
        majority_bits = (
            2 * _count_bits(hashes.view(np.int64), text_idx, len(texts))
            > n_shingles[:, None]
        )
        return pa.array(
            np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
        )

    return map_texts(text, compute_fingerprints, "long")


def _count_bits(hashes: np.ndarray, text_idx: np.ndarray, n_texts: int) -> np.ndarray:
    """Count how many of each text's hashes have each of the 64 bits set."""
    bin_offsets = text_idx * 16
    histograms = [
        np.bincount(bin_offsets + (hashes >> shift & 15), minlength=16 * n_texts)
        for shift in range(0, 64, 4)
    ]
    return np.hstack(
        [histogram.reshape(n_texts, 16) @ _BITS_OF_NIBBLE for histogram in histograms]
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Null texts and texts
    without words share fingerprint zero, so they fall in the same group. Duplicate rows are preserved.
    """
    fingerprints, components = _cluster_fingerprints(docs, shingle_words, max_distance)
    component_ids = components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    component_lookup = lookup_join(components, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each of the :func:`near_duplicate_groups`.

    Ties are broken by text hash and then by the remaining columns, so the result is deterministic.
    """
    _, components = _cluster_fingerprints(docs, shingle_words, max_distance)
    # Use two scalar join keys: Spark would cast a struct key, causing a second shuffle of the texts.
    key_fields = {
        unique_column_name(docs, field): field for field in ("rank", "text_hash")
    }
    join_keys = list(key_fields)
    retained_keys = (
        components.groupBy("component")
        .agg(F.min("document").alias("first"))
        .select("first.*")
        .toDF(*join_keys)
    )
    keyed_docs = docs.withColumns(
        {key: unique_row_key()[field] for key, field in key_fields.items()}
    )
    tiebreaker = F.struct(docs["*"]).dropFields("text").cast("string")
    return (
        first_row_per_group(keyed_docs, join_keys, [tiebreaker])
        .join(retained_keys, join_keys)
        .drop(*join_keys)
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and the first document and connected component of each distinct fingerprint."""
    fingerprint_col = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = settle(
        docs.select("doc_id", unique_row_key().alias("document"), fingerprint_col)
    )
    min_aggs = [F.min(column).alias(column) for column in ("doc_id", "document")]
    distinct_fingerprints = settle(fingerprints.groupBy("fingerprint").agg(*min_aggs))
    edges = build_hamming_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    return fingerprints, settle(
        with_component(distinct_fingerprints, "fingerprint", edges)
    )
