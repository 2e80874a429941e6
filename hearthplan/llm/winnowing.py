"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Hash every n-gram of ``gram`` characters, then keep the minimum of every ``window`` consecutive hashes and its
position, taking the rightmost on ties. Selection depends only on the window, so a common substring of
``gram + window - 1`` characters always yields a shared fingerprint, while one shorter than ``gram`` is
ignored. About 2 in ``window + 1`` hashes are kept. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.llm.blocks import (
    Ragged,
    RollingHash,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    to_struct_array,
    sliding_window_argmin,
)
from hearthplan.llm.corpus import text_or_empty, with_struct_fields

NGRAM_SIZE = 16
WINDOW = 17


def winnow(text: Column | str, gram: int = NGRAM_SIZE, window: int = WINDOW) -> Column:
    """Return a struct of fingerprint ``hashes`` and their zero-based code point ``positions``, in text order.

    A text too short for a full window keeps its minimum hash, and one shorter than ``gram`` is hashed
    whole. A null or empty text has no fingerprints.
    """

    def compute_fingerprints(texts: Ragged) -> pa.Array:
        code_points = _code_points(texts)
        hashes = _ngram_hashes(code_points, gram, window)
        min_indices = sliding_window_argmin(hashes.values, window)
        min_indices = min_indices[hashes.fits(window)[: len(min_indices)]]
        min_indices = min_indices[np.diff(min_indices, prepend=-1) > 0]
        offsets = np.searchsorted(min_indices, hashes.offsets)
        # Rows for short texts are left-padded, so count positions back from the last n-gram.
        base_offsets = (
            hashes.offsets[1:] - 1 - np.maximum(code_points.lengths - gram, 0)
        )
        positions = (min_indices - np.repeat(base_offsets, np.diff(offsets))).astype(
            np.int32
        )
        return to_struct_array(
            hashes=to_list_array(offsets, hashes.values[min_indices].view(np.int64)),
            positions=to_list_array(offsets, positions),
        )

    return map_texts(
        F.make_valid_utf8(text),
        compute_fingerprints,
        "hashes array<long>, positions array<int>",
    )


def with_fingerprints(
    docs: DataFrame, gram: int = NGRAM_SIZE, window: int = WINDOW
) -> DataFrame:
    """Add the ``hashes`` and ``positions`` columns from :func:`winnow`. Identical texts get identical fingerprints."""
    return with_struct_fields(docs, winnow(text_or_empty(), gram, window))


def jaccard_similarity(hashes: Column | str, other_hashes: Column | str) -> Column:
    """Return the Jaccard similarity (0 to 1) of two texts' distinct hashes. Two empty texts score 1."""
    intersection_size, union_size = (
        F.size(set_op(hashes, other_hashes))
        for set_op in (F.array_intersect, F.array_union)
    )
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def _code_points(texts: Ragged) -> Ragged:
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return Ragged(
        code_points,
        lengths_to_offsets(
            pc.utf8_length(texts.to_binary().view(pa.string())).to_numpy()
        ),
    )


def _ngram_hashes(code_points: Ragged, gram: int, window: int) -> Ragged:
    """Return a row of n-gram hashes per text, left-padding rows shorter than a window with their first hash."""
    hasher = RollingHash(code_points.values)
    lengths = code_points.lengths
    all_hashes = hasher.grams(gram)
    hashes = all_hashes[code_points.fits(gram)[: len(all_hashes)]]
    ngram_counts = np.maximum(lengths - gram + 1, 0)
    padding = np.where(lengths > 0, np.maximum(window - ngram_counts, 0), 0)
    first_hashes = hasher.spans(
        code_points.offsets[:-1], code_points.offsets[:-1] + np.minimum(lengths, gram)
    )
    padded = np.insert(
        hashes,
        np.repeat(lengths_to_offsets(ngram_counts)[:-1], padding),
        np.repeat(first_hashes, padding),
    )
    return Ragged(padded, lengths_to_offsets(ngram_counts + padding))
