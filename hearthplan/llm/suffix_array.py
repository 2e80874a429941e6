"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and LCP computation for one shard.

A suffix is *S-type* if it sorts before the next suffix and *L-type* if it sorts after. An S-type suffix preceded by
an L-type one is *leftmost S-type* (LMS). Once the LMS suffixes are sorted, two linear scans induce the full order.
"""

import numpy as np

from hearthplan.llm.blocks import lengths_to_offsets, concat_ranges, run_offsets

# Markers for slots that a scan has yet to fill and slots that it should skip.
_AWAITED, _UNUSED = -1, 0


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array ``data``, in lexicographic order."""
    with_sentinel = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    return _sort_suffixes(with_sentinel)[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes recursively with SA-IS. ``text`` must end with a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] > is_s_type[:-1]) + 1
    induced_sort = _InducedSorter(text, is_s_type)

    # Induced sorting from any initial order of the LMS suffixes sorts the LMS substrings.
    lms_idx = np.full(len(text), -1, np.int32)
    lms_idx[lms_positions] = np.arange(len(lms_positions))
    order = lms_idx[induced_sort(lms_positions[_radix_argsort(text[lms_positions])])]
    order = order[order >= 0]
    reduced_text = _name_lms_substrings(text, lms_positions, order)
    if reduced_text[order[-1]] < len(order) - 1:
        order = _sort_suffixes(reduced_text)
    return induced_sort(lms_positions[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. All suffixes starting in a run of equal symbols have the same type."""
    boundaries = run_offsets(text)
    symbols = text[boundaries[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(boundaries))


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its dense rank."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    equals_previous = np.zeros(len(order), bool)
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    if len(candidates):
        candidate_lengths = lengths[candidates]
        positions = concat_ranges(starts[candidates], candidate_lengths)
        symbols_match = (
            text[positions]
            == text[
                positions
                + np.repeat(
                    starts[candidates - 1] - starts[candidates], candidate_lengths
                )
            ]
        )
        equals_previous[candidates] = np.logical_and.reduceat(
            symbols_match, lengths_to_offsets(candidate_lengths)[:-1]
        )
    ranks = np.cumsum(~equals_previous) - 1
    reduced_text = np.empty(len(order), np.min_scalar_type(ranks[-1]))
    reduced_text[order] = ranks
    return reduced_text


def _radix_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``symbols``, using a stable radix sort with 16 bits per pass."""
    order = symbols.astype(np.uint16, copy=False).argsort(kind="stable")
    if symbols.itemsize > 2:
        order = order[(symbols[order] >> 16).astype(np.uint16).argsort(kind="stable")]
    return order


class _InducedSorter:
    """Induces the order of all suffixes from the sorted LMS suffixes. Each symbol has a bucket, L-type suffixes first."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        bucket_sizes = np.bincount(text)
        n_s_type = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
        self._edges = lengths_to_offsets(bucket_sizes)
        type_counts = np.column_stack([bucket_sizes - n_s_type, n_s_type]).ravel()
        self._smaller_slot = np.repeat(
            np.tile([False, True], len(bucket_sizes)), type_counts
        )
        self._after_larger = np.append(False, ~is_s_type[:-1])
        self._after_smaller = np.append(False, is_s_type[:-1])

    def __call__(self, lms_positions: np.ndarray) -> np.ndarray:
        slots = np.where(self._smaller_slot, np.int32(_UNUSED), np.int32(_AWAITED))
        symbols = self._text[lms_positions]
        cumulative_counts = np.cumsum(
            np.bincount(symbols, minlength=len(self._edges) - 1)
        )
        slots[
            (self._edges[1:] - cumulative_counts)[symbols]
            + np.arange(len(lms_positions))
        ] = lms_positions
        self._scan(slots, self._edges[:-1].copy(), self._after_larger)
        slots[self._smaller_slot] = _AWAITED
        reversed_slots = slots[::-1].copy()
        self._scan(
            reversed_slots[:-1], len(slots) - self._edges[1:], self._after_smaller
        )
        reversed_slots[-1] = len(slots) - 1
        return reversed_slots[::-1]

    def _scan(
        self, slots: np.ndarray, bucket_heads: np.ndarray, induce_mask: np.ndarray
    ) -> None:
        """Scan the slots in order, placing the predecessor of each suffix in ``induce_mask`` at its bucket head.

        All slots before the next unfilled one are final, so they are processed as one batch.
        """
        position, lookahead = 0, 256
        while position < len(slots):
            window = slots[position : position + lookahead]
            first_unfilled = window.argmin()
            ready = (
                window[:first_unfilled]
                if window[first_unfilled] == _AWAITED
                else window
            )
            position = position + len(ready)
            lookahead = 4 * len(ready) + 256
            suffixes = ready[induce_mask.take(ready)] - 1
            symbols = self._text.take(suffixes)
            order = _radix_argsort(symbols)
            symbols = symbols.take(order)
            boundaries = run_offsets(symbols)
            buckets = symbols.take(boundaries[:-1])
            counts = boundaries[1:] - boundaries[:-1]
            write_offsets = bucket_heads.take(buckets)
            slots[
                (write_offsets - boundaries[:-1]).repeat(counts) + np.arange(len(order))
            ] = suffixes.take(order)
            bucket_heads[buckets] = write_offsets + counts


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Build the permuted longest common prefix (PLCP) array.

    For each suffix in text order, this is the number of leading bytes shared with its predecessor in ``suffix_array``.
    If both are preceded by the same byte, the value is the previous one minus one. Only the remaining,
    irreducible values are computed directly (Kärkkäinen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    padded = np.append(data, np.zeros(16, np.uint8))
    uint64_view = np.ndarray(size + 8, "<u8", padded, strides=(1,))

    match_ends = np.zeros(size, np.int64)
    starts = np.flatnonzero(~is_reducible)
    suffix_pos = starts
    predecessor_pos = predecessors[starts]
    while len(starts):
        diff_bits = uint64_view[suffix_pos] ^ uint64_view[predecessor_pos]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(suffix_pos, predecessor_pos))
        match_ends[starts] = suffix_pos + step
        active = np.flatnonzero(step == 8)
        starts = starts[active]
        suffix_pos = suffix_pos[active] + 8
        predecessor_pos = predecessor_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)
