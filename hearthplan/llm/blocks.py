"""Executor-side helpers to split Arrow batches into bounded NumPy blocks, tokenize them and compute rolling hashes."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for a block's 64-bit hashes to fit in the CPU cache.
BLOCK_BYTES = 2**17

# Lookup tables for ``bytes.translate`` that map word bytes to 1 and separators to 0.
NON_WHITESPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_of_value(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``width`` values stays within its row."""
        n_windows = np.maximum(self.lengths - width + 1, 0)
        return np.repeat(
            np.tile([True, False], len(self)),
            np.column_stack([n_windows, self.lengths - n_windows]).ravel(),
        )

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Extract the given spans of values into a new ragged array, one row per span."""
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def blocks(self, size: int = BLOCK_BYTES) -> Iterator[tuple[slice, "Ragged"]]:
        """Yield (row slice, block) pairs of about ``size`` values each, without splitting rows."""
        for row_slice in iter_row_slices(self.offsets, size):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield row_slice, Ragged(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def to_binary(self) -> pa.Array:
        offsets = self.offsets * self.values.itemsize
        data = np.ascontiguousarray(self.values)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_values`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche mix to 64-bit hashes in place, so each output bit depends on every input bit."""
    hashes ^= hashes >> 32
    hashes *= np.uint64(_HASH_BASE)
    hashes ^= hashes >> 29
    return hashes


class RollingHash:
    """Karp-Rabin hash modulo 2**64 that uses prefix sums to hash any span of ``values`` in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = self._powers_of(_HASH_BASE, len(values) + 1)
        terms = values.astype(np.uint64)
        terms += 1
        terms *= self._powers_of(pow(_HASH_BASE, -1, 2**64), len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    @staticmethod
    def _powers_of(base: int, count: int) -> np.ndarray:
        powers = np.full(count, base, np.uint64)
        powers[:1] = 1
        return np.cumprod(powers, out=powers)

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= self._powers[ends]
        return mix_hashes(hashes)

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of every n-gram of ``length`` values."""
        return self.spans(slice(None, -length), slice(length, None))


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, taking the rightmost on ties.

    Only the upper 32 bits of each hash are compared, so the lower 32 bits can encode its index.
    """
    keys = hashes | _LOW_32_BITS_MASK
    keys -= np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (~keys & _LOW_32_BITS_MASK).view(np.int64)


@dataclass(frozen=True)
class Words:
    """A block of texts tokenized into words, with ASCII letters lowercased."""

    spaced: Ragged  # one row per word: its bytes plus a trailing space
    offsets: np.ndarray  # text ``i`` spans words ``offsets[i]:offsets[i + 1]``

    @classmethod
    def of(cls, texts: Ragged, word_mask: bytes = ALPHANUMERIC_MASK) -> "Words":
        data = np.insert(texts.values, texts.offsets[1:], ord(" ")).tobytes().lower()
        in_word = np.frombuffer(data.translate(word_mask), bool)
        is_word_end = np.zeros_like(in_word)
        np.greater(in_word[:-1], in_word[1:], out=is_word_end[1:])
        keep_mask = in_word | is_word_end
        word_bytes = np.frombuffer(data, np.uint8)[keep_mask]
        space_positions = np.flatnonzero(is_word_end[keep_mask])
        word_bytes[space_positions] = ord(" ")
        offsets = np.searchsorted(
            np.flatnonzero(is_word_end), texts.offsets + np.arange(len(texts) + 1)
        )
        return cls(
            Ragged(word_bytes, np.concatenate([[0], space_positions + 1])), offsets
        )

    def hashed(self) -> Ragged:
        """Return the 64-bit hash of each word, with one row per text."""
        word_offsets = self.spaced.offsets
        return Ragged(
            RollingHash(self.spaced.values).spans(word_offsets[:-1], word_offsets[1:]),
            self.offsets,
        )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def map_texts(
    text: Column | str,
    func: Callable[[Ragged], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of ``text`` in an Arrow UDF, one block of rows at a time."""

    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for _, block in Ragged.of_bytes(texts).blocks(block_bytes)]
        )

    return F.arrow_udf(map_blocks, return_type)(text)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge small batches into batches of about ``target_bytes``. Larger batches are not split."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            batch = pa.concat_batches(buffer) if len(buffer) > 1 else batch
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffer:
        yield pa.concat_batches(buffer)


def split_last_group(
    batch: pa.RecordBatch, key: str
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a batch sorted by ``key`` into complete groups and the last group, which may continue in the next batch."""
    keys = batch[key].to_numpy()
    split_index = int(np.searchsorted(keys, keys[-1]))
    return batch.slice(0, split_index), batch.slice(split_index)
