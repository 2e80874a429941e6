"""Pack documents into training sequences, splitting only those that exceed the capacity (Ding et al., 2024).

Each input partition is tokenized and packed in a streaming pass using bounded-space best fit (Csirik and
Johnson, 2001). No shuffle is required, and task memory does not grow with partition size.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.llm.blocks import (
    Ragged,
    coalesce_batches,
    lengths_to_offsets,
    concat_ranges,
)
from hearthplan.llm.corpus import share, text_or_empty
from hearthplan.llm.tokenizing import CachingEncoder

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_BLOCK_BYTES = 2**22
_SEQUENCES_PER_PARTITION = 2**33


class BestFitPacker:
    """Online bin packer that permanently assigns each item to the open bin with the tightest fit.

    Bit ``n`` of a bitset is set when some open bin has exactly ``n`` free space, so the best fit is the
    lowest set bit at or above the item's length. If a new bin is needed while ``open_bins`` bins are
    already open, the fullest one is closed.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._open_bins = open_bins
        self._free_spaces = 0
        self._bins_with: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset. Ties go to the oldest bin."""
        if self._free_spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self.n_open == self._open_bins and length < self._capacity:
                self._take_tightest(1)
            bin_id, free_space = self.n_bins, self._capacity
            self.n_bins += 1
        if free_space > length:
            heapq.heappush(self._bins_with[free_space - length], bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self.n_open += 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, required_space: int) -> tuple[int, int]:
        candidate_mask = self._free_spaces >> required_space
        free_space = (
            required_space + (candidate_mask & -candidate_mask).bit_length() - 1
        )
        bin_id = heapq.heappop(self._bins_with[free_space])
        if not self._bins_with[free_space]:
            self._free_spaces ^= 1 << free_space
        self.n_open -= 1
        return bin_id, free_space


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    open_bins: int = 4096,
    lookahead_tokens: int = 2**22,
) -> DataFrame:
    """Tokenize and pack ``docs``, returning (doc_id, piece, start, length, ids, sequence_id, offset) per piece.

    Each document is encoded as its token ids followed by ``eos_token_id``, so null or empty text yields
    only that token. Only documents longer than ``capacity`` are split: the first piece holds the remainder
    and the rest are full length. ``ids`` stores a piece's token ids as little-endian uint32 values.
    Duplicate rows are each packed, and other columns are dropped.

    Pieces are sorted by descending length within buffers of about ``lookahead_tokens`` tokens to improve
    bin utilization; 0 preserves row order. Sequence ids are assigned per partition, so the result is
    deterministic if the partitioning is, as with a stored table. ``tokenizer_file`` is read on the driver
    and does not need to exist on executors.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive.")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = share(docs.sparkSession, CachingEncoder(tokenizer_file))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _BLOCK_BYTES):
            for rows, texts in Ragged.of_bytes(batch["text"]).blocks(_BLOCK_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    encoder.value.encode(texts),
                    capacity,
                    eos_token_id,
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_bins)
        base_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        for pieces in coalesce_batches(
            tokenize_and_split(batches), 4 * lookahead_tokens
        ):
            lengths = pieces["length"].to_numpy()
            order = (
                np.argsort(-lengths, kind="stable")
                if lookahead_tokens
                else np.arange(len(pieces))
            )
            bin_ids, offsets = np.empty((2, len(pieces)), np.int64)
            bin_ids[order], offsets[order] = zip(
                *map(packer.place, lengths[order].tolist())
            )
            yield pieces.append_column(
                "sequence_id", pa.array(base_id + bin_ids)
            ).append_column("offset", offsets)
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    return texts.mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into (sequence_id, ids, doc_ids, offsets) rows, with each document's start offset."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", token_ids, "parts.doc_id", "parts.offset"
    ).toDF("sequence_id", "ids", "doc_ids", "offsets")


def _split_into_pieces(
    doc_ids: pa.Array, tokens: Ragged, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    n_full, remainders = np.divmod(tokens.lengths, capacity)
    doc_idx = np.repeat(np.arange(len(tokens)), n_full + 1)
    piece_idx = concat_ranges(np.zeros_like(n_full), n_full + 1)
    ends = remainders[doc_idx] + 1 + piece_idx * capacity
    lengths = np.minimum(ends, capacity)
    token_ids = Ragged(
        np.insert(tokens.values, tokens.offsets[1:], eos_token_id),
        lengths_to_offsets(lengths),
    ).to_binary()
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        ends - lengths,
        lengths,
        token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
