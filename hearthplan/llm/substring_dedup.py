"""Exact substring deduplication across documents (Lee et al., 2022) using sharded suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of a text. Its *anchor* is its minimizer: the smallest hash among
its n-grams of half that length. Identical windows have the same anchor, so sharding by anchor misses no duplicates.
Consecutive windows with the same anchor are grouped into a *piece*.

1. Anchors are counted without shuffling their text. Pieces whose anchor occurs in only one text are skipped.
2. The remaining pieces are extracted and partitioned by anchor. Hot anchors are split by window to reduce skew.
3. Windows that cannot be duplicates are trimmed off, and a suffix array is built per shard. Identical windows
   are then adjacent with a long common prefix, and all but those in the earliest document are marked for removal.

There is roughly one piece per 14 bytes, so pieces are shuffled in packed batches rather than as individual rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.llm.blocks import (
    BLOCK_BYTES,
    Ragged,
    coalesce_batches,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix_hashes,
    iter_row_slices,
    to_struct_array,
    sliding_window_argmin,
)
from hearthplan.llm.corpus import (
    NULL_ID_RANK,
    left_join_column,
    id_to_rank,
    settle,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from hearthplan.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    estimate_bucket_count,
    map_buckets,
    serialize_by_bucket,
    deserialize_batches,
)
from hearthplan.llm.suffix_array import build_plcp_array, build_suffix_array

# A byte range within a text.
_RUN_SCHEMA = pa.schema(
    {"text_id": pa.int64(), "start": pa.int32(), "length": pa.int32()}
)
# A piece's location. During anchor counting, "shared" flags anchors known to occur in multiple texts.
_LOCATION_SCHEMA = pa.schema([*_RUN_SCHEMA, ("anchor", pa.uint32())])
_ENTRY_SCHEMA = pa.schema([*_LOCATION_SCHEMA, ("shared", pa.bool_())])
# A piece with its bytes (null once it is a confirmed duplicate) and its other start offsets in the same text ("again").
_PIECE_SCHEMA = pa.schema(
    [
        *_LOCATION_SCHEMA,
        ("rank", pa.int64()),
        ("piece", pa.binary()),
        ("again", pa.list_(pa.int32())),
    ]
)

# Memory overhead per piece in bytes, excluding its content.
_PIECE_OVERHEAD = 36
_HASH_BLOCK_BYTES = 2**16
_COMBINE_BATCH_BYTES = 2**23
_SHARD_BYTES = 2**21
# Expected number of sampled pieces for an anchor exactly at the hot threshold.
_SAMPLES_PER_HOT_ANCHOR = 16
# Minimum fraction of a bucket's pieces for an anchor to count as hot. This bounds the number of hot anchors.
_HOT_ANCHOR_FRACTION = 1 / 8


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, crowded_pieces: int = 1024
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Adds ``kept``, the remaining bytes, and ``removed``, the maximal byte ranges (start, end) removed from the
    UTF-8 text. A range may split a multibyte character; use ``make_valid_utf8`` to convert ``kept`` to valid text.
    Matches are computed on the original input and never span document boundaries. Rows with the same id are not
    deduplicated against each other, and null ids rank last. Nothing is removed from null or short texts.

    ``crowded_pieces`` is the approximate minimum number of pieces an anchor needs before it can be treated as hot
    and split across shards. It does not affect the result.
    """
    if not 2 <= min_bytes < 2**16:
        raise ValueError("min_bytes must be from 2 to 65535.")
    texts = _distinct_texts(docs, min_bytes)
    n_buckets = estimate_bucket_count(
        docs.sparkSession, texts.agg(F.sum("size")).first()[0] or 0
    )
    shared_locations = settle(_pieces_with_shared_anchors(texts, min_bytes, n_buckets))
    pieces = _extract_pieces(
        texts, shared_locations, min_bytes, n_buckets, crowded_pieces
    )
    runs = _find_repeated_runs(pieces, min_bytes, n_buckets)
    matches = texts.join(runs, "text_id", "left").select(
        "digest", F.struct("rank", "runs").alias("finding")
    )

    match_col = unique_column_name(docs)
    full_text_run = F.array(
        F.struct(
            F.lit(0).alias("start"), F.octet_length(text_or_empty()).alias("length")
        )
    )
    is_exact_duplicate = id_to_rank("doc_id") > F.col(match_col)["rank"]
    runs_to_remove = F.when(is_exact_duplicate, full_text_run).otherwise(
        F.col(match_col)["runs"]
    )
    remove_udf = F.arrow_udf(
        _remove_runs, "kept binary, removed array<struct<start: int, end: int>>"
    )
    return with_struct_fields(
        left_join_column(docs, _digest(), settle(matches), match_col),
        remove_udf(text_or_empty(), runs_to_remove),
    ).drop(match_col)


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _distinct_texts(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the distinct texts of at least ``min_bytes`` bytes, each with the rank of its earliest document."""
    texts = docs.select(
        text_or_empty().alias("text"), id_to_rank("doc_id").alias("rank")
    )
    distinct_texts = (
        texts.filter(F.octet_length("text") >= min_bytes)
        .groupBy("text")
        .agg(F.min("rank").alias("rank"))
    )
    metadata_columns = {
        "text_id": F.monotonically_increasing_id(),
        "digest": _digest(),
        "size": F.octet_length("text"),
    }
    return settle(distinct_texts.withColumns(metadata_columns))


def _bucket_for_text(
    text_id: Column | np.ndarray, n_buckets: int
) -> Column | np.ndarray:
    """Return the bucket that co-locates a text with its matches. The prime modulus mixes in the id's upper bits."""
    return text_id % 1_000_000_007 % n_buckets


def _bucket_by_text_id(batch: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    return serialize_by_bucket(
        batch, _bucket_for_text(batch["text_id"].to_numpy(), n_buckets)
    )


def _pieces_with_shared_anchors(
    texts: DataFrame, min_bytes: int, n_buckets: int
) -> DataFrame:
    """Return the locations of pieces whose anchor occurs in multiple texts, as packed batches bucketed by text id."""

    def partition_by_anchor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            _build_anchor_entries(
                block, batch["text_id"].to_numpy()[rows], min_bytes, n_buckets
            )
            for batch in batches
            for rows, block in Ragged.of_bytes(batch["text"]).blocks(_HASH_BLOCK_BYTES)
        )
        return (
            _partition_entries(chunk, n_buckets)
            for chunk in coalesce_batches(entries, 2 * _COMBINE_BATCH_BYTES)
        )

    def filter_shared(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = deserialize_batches(packed_batches, _ENTRY_SCHEMA)
        is_shared, _ = _find_shared_anchors(entries)
        yield _bucket_by_text_id(
            entries.select(_LOCATION_SCHEMA.names).filter(is_shared), n_buckets
        )

    return map_buckets(
        texts.select("text_id", "text").mapInArrow(
            partition_by_anchor, PACKED_BATCH_SCHEMA
        ),
        filter_shared,
        PACKED_BATCH_SCHEMA,
    )


def _ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes. Each step combines two hashes to cover up to twice the width."""
    width = min(8, 1 << length.bit_length() - 1)
    hashes = mix_hashes(
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
            np.uint64
        )
    )
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] * np.uint64(pow(0xD6E8FEB86659FD93, width, 2**64))
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def _build_anchor_entries(
    texts: Ragged, text_ids: np.ndarray, min_bytes: int, n_buckets: int
) -> pa.RecordBatch:
    """Build one entry per piece. The ``home`` column holds the bucket in which its anchor is counted."""
    ngram_size = min_bytes // 2
    hashes = _ngram_hashes(texts.values, ngram_size)
    anchor_positions = sliding_window_argmin(hashes, min_bytes - ngram_size + 1)
    anchor_positions[~texts.fits(min_bytes)[: len(anchor_positions)]] = -1
    boundaries = run_offsets(anchor_positions)
    is_valid = anchor_positions[boundaries[:-1]] >= 0
    starts = boundaries[:-1][is_valid]
    n_pieces = np.diff(np.searchsorted(starts, texts.offsets))
    anchors = mix_hashes(hashes[anchor_positions[starts]])
    columns = {
        "text_id": text_ids.repeat(n_pieces),
        "start": (starts - texts.offsets[:-1].repeat(n_pieces)).astype(np.int32),
        "length": (np.diff(boundaries)[is_valid] + (min_bytes - 1)).astype(np.int32),
        "anchor": anchors.astype(np.uint32),
        "home": ((anchors >> 32) * n_buckets >> 32).astype(np.int32),
    }
    return pa.record_batch(columns)


def _duplicate_key_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of the 32-bit keys that occur more than once, sorted by key."""
    packed = keys.astype(np.uint64)
    packed <<= 32
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    equals_previous = np.zeros(len(keys) + 1, bool)
    equals_previous[1:-1] = packed[1:] ^ packed[:-1] < 2**32
    return (
        packed[equals_previous[1:] | equals_previous[:-1]]
        .astype(np.uint32)
        .astype(np.intp)
    )


def _find_shared_anchors(
    entries: pa.RecordBatch, anchor_buckets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of entries whose anchor is known to be in multiple texts, and one entry index per repeated anchor."""
    anchors = entries["anchor"].to_numpy()
    is_shared = entries["shared"].to_numpy(zero_copy_only=False, writable=True)
    order = _duplicate_key_indices(anchors)
    boundaries = run_offsets(
        anchors[order]
        if anchor_buckets is None
        else anchor_buckets[order].astype(np.int64) << 32 | anchors[order]
    )
    group_sizes = np.diff(boundaries)
    text_ids = entries["text_id"].to_numpy()[order]
    implies_shared = (
        text_ids != text_ids[boundaries[:-1]].repeat(group_sizes)
    ) | is_shared[order]
    is_shared[order] = (
        np.diff(lengths_to_offsets(implies_shared)[boundaries]) > 0
    ).repeat(group_sizes)
    return is_shared, order[boundaries[:-1]]


def _partition_entries(entries: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Assign entries to buckets and serialize them as packed batches.

    If an anchor is already shared within this batch, only one flagged representative goes to the anchor's bucket.
    The rest are bucketed by text id, so a passage repeated throughout the corpus does not skew one bucket.
    """
    anchor_buckets = entries["home"].to_numpy()
    locations = entries.select(_LOCATION_SCHEMA.names)
    is_shared, representatives = _find_shared_anchors(
        locations.append_column("shared", pa.repeat(False, len(locations))),
        anchor_buckets,
    )
    buckets = anchor_buckets.copy()
    buckets[is_shared] = _bucket_for_text(
        locations["text_id"].to_numpy()[is_shared], n_buckets
    )
    buckets[representatives] = anchor_buckets[representatives]
    return serialize_by_bucket(
        locations.append_column("shared", pa.array(is_shared)), buckets
    )


def _plan_search(
    shared_locations: DataFrame, min_bytes: int, crowded_pieces: int
) -> tuple[np.ndarray, int]:
    """Estimate the hot anchors and the number of search buckets. Both affect only partitioning, not the result."""
    spark = shared_locations.sparkSession
    n_pieces = shared_locations.agg(F.sum("n_rows")).first()[0] or 0
    windows_per_piece = min_bytes // 4 + 1
    total_bytes = n_pieces * (min_bytes + windows_per_piece + _PIECE_OVERHEAD)
    hot_threshold = max(
        crowded_pieces,
        _HOT_ANCHOR_FRACTION * n_pieces / estimate_bucket_count(spark, total_bytes),
    )
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / hot_threshold)

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = deserialize_batches([batch], _LOCATION_SCHEMA)[
                "anchor"
            ].to_numpy()
            is_sampled = (
                np.random.default_rng(anchors[:8]).random(len(anchors))
                < sample_fraction
            )
            yield pa.record_batch({"anchor": anchors[is_sampled].astype(np.int64)})

    anchor_counts = (
        shared_locations.select("parcel")
        .mapInArrow(sample_anchors, "anchor long")
        .groupBy("anchor")
        .count()
    )
    hot_rows = anchor_counts.filter(
        F.col("count") >= sample_fraction * hot_threshold
    ).collect()
    total_bytes += (
        sum(row["count"] for row in hot_rows)
        / sample_fraction
        * windows_per_piece
        * (min_bytes + _PIECE_OVERHEAD)
    )
    return np.array(
        [row["anchor"] for row in hot_rows], np.uint32
    ), estimate_bucket_count(spark, int(total_bytes))


def _extract_pieces(
    texts: DataFrame,
    shared_locations: DataFrame,
    min_bytes: int,
    n_buckets: int,
    crowded_pieces: int,
) -> DataFrame:
    """Extract the shared pieces' bytes into packed batches bucketed by anchor, combining duplicates map-side."""
    hot_anchors, n_search_buckets = _plan_search(
        shared_locations, min_bytes, crowded_pieces
    )

    def slice_texts(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = deserialize_batches(batches, _LOCATION_SCHEMA)
        text_table = pa.Table.from_batches(batches).select(["text_id", "rank", "text"])
        block = Ragged.of_bytes(text_table["text"])
        ranks = text_table["rank"].combine_chunks()
        text_idx = pc.index_in(
            locations["text_id"], text_table["text_id"].combine_chunks()
        ).to_numpy()
        starts = block.offsets[text_idx] + locations["start"].to_numpy()
        lengths = locations["length"].to_numpy()
        order = np.argsort(starts)
        for row_slice in iter_row_slices(
            lengths_to_offsets(lengths[order]), BLOCK_BYTES
        ):
            rows = order[row_slice]
            piece_bytes = block.cut(starts[rows], lengths[rows]).to_binary()
            columns = [
                *locations.take(rows).columns,
                ranks.take(text_idx[rows]),
                piece_bytes,
                _null_position_lists(len(rows)),
            ]
            yield pa.record_batch(columns, schema=_PIECE_SCHEMA)

    def combine_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pieces in coalesce_batches(batches, 2 * _COMBINE_BATCH_BYTES):
            earliest_pieces, duplicates = _split_duplicates(pieces)
            is_hot = np.isin(earliest_pieces["anchor"].to_numpy(), hot_anchors)
            yield from (
                _deduplicate_within_text(earliest_pieces.filter(~is_hot)),
                duplicates,
            )
            for windows in coalesce_batches(
                _split_into_windows(earliest_pieces.filter(is_hot), min_bytes),
                _COMBINE_BATCH_BYTES,
            ):
                earliest_windows, duplicates = _split_duplicates(windows)
                yield from (_deduplicate_within_text(earliest_windows), duplicates)

    def extract_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pieces in coalesce_batches(
            combine_duplicates(slice_texts(list(batches))), _COMBINE_BATCH_BYTES
        ):
            # Confirmed duplicates have a null anchor and pass through the search stage unchanged.
            partition_keys = pc.coalesce(
                pieces["anchor"].cast(pa.int64()), pieces["text_id"]
            ).to_numpy()
            yield serialize_by_bucket(
                pieces, _bucket_for_text(partition_keys, n_search_buckets)
            )

    bucket = _bucket_for_text(F.col("text_id"), n_buckets).cast("int")
    bucketed_texts = texts.select(bucket.alias("bucket"), "text_id", "rank", "text")
    return map_buckets(
        bucketed_texts.unionByName(
            shared_locations.drop("n_rows"), allowMissingColumns=True
        ),
        extract_and_partition,
        PACKED_BATCH_SCHEMA,
    )


def _window_hashes(pieces: Ragged, min_bytes: int) -> np.ndarray:
    """Compute a 32-bit hash for each window of the pieces."""
    hashes = _ngram_hashes(pieces.values, min_bytes)
    return (hashes[pieces.fits(min_bytes)[: len(hashes)]] >> 32).astype(np.uint32)


def _split_into_windows(
    pieces: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Explode pieces into one piece per window, using the hash of the full window as its anchor."""
    for rows, block in Ragged.of_bytes(pieces["piece"]).blocks():
        starts = np.flatnonzero(block.fits(min_bytes))
        piece_idx = block.row_at(starts)
        lengths = np.full(len(starts), min_bytes)
        anchors = _window_hashes(block, min_bytes)
        windows = block.cut(starts, lengths).to_binary()
        yield _slice_pieces(
            pieces[rows],
            piece_idx,
            starts - block.offsets[piece_idx],
            lengths,
            pa.array(anchors),
            windows,
        )


def _slice_pieces(
    pieces: pa.RecordBatch,
    piece_idx: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    anchors: pa.Array,
    data: pa.Array,
) -> pa.RecordBatch:
    """Build new pieces that start ``offsets`` bytes into the pieces selected by ``piece_idx``."""
    text_ids = pieces["text_id"].take(piece_idx)
    ranks = pieces["rank"].take(piece_idx)
    starts = (pieces["start"].to_numpy()[piece_idx] + offsets).astype(np.int32)
    columns = [
        text_ids,
        starts,
        lengths.astype(np.int32),
        anchors,
        ranks,
        data,
        _null_position_lists(len(piece_idx)),
    ]
    return pa.record_batch(columns, schema=_PIECE_SCHEMA)


def _null_position_lists(n_pieces: int) -> pa.Array:
    return pa.nulls(n_pieces, pa.list_(pa.int32()))


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, with equal values sharing a code."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _deduplicate_within_text(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Collapse all occurrences of a piece within a text into one row, since repetitive texts can have very many."""
    keys = _factorize(pieces["text_id"]) << 32 | _factorize(pieces["piece"])
    order = np.argsort(keys, kind="stable")
    boundaries = run_offsets(keys[order])
    flat_starts = np.delete(pieces["start"].to_numpy()[order], boundaries[:-1])
    offsets = pa.array(boundaries - np.arange(len(boundaries)), pa.int32())
    other_starts = pa.ListArray.from_arrays(
        offsets, flat_starts, mask=pa.array(np.diff(boundaries) == 1)
    )
    return (
        pieces.drop_columns("again")
        .take(order[boundaries[:-1]])
        .append_column("again", other_starts)
    )


def _build_repeat_runs(
    pieces: pa.RecordBatch,
    piece_idx: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    """Expand duplicate ranges to every occurrence of their piece, merging overlapping or adjacent ranges per text."""
    other_starts = pieces["again"].take(piece_idx)
    parent_idx = pc.list_parent_indices(other_starts).to_numpy()
    shifts = (
        other_starts.flatten().to_numpy()
        - pieces["start"].to_numpy()[piece_idx[parent_idx]]
    )
    offsets = np.append(offsets, offsets[parent_idx] + shifts)
    piece_idx = np.append(piece_idx, piece_idx[parent_idx])
    lengths = np.append(lengths, lengths[parent_idx])
    base_offsets = (_factorize(pieces["text_id"].take(piece_idx)) << 32) + pieces[
        "start"
    ].to_numpy()[piece_idx]
    first_idx, starts, ends = _merge_intervals(
        base_offsets + offsets, base_offsets + offsets + lengths
    )
    null_columns = [
        pa.nulls(len(first_idx), dtype) for dtype in (pa.uint32(), pa.binary())
    ]
    return _slice_pieces(
        pieces,
        piece_idx[first_idx],
        starts - base_offsets[first_idx],
        ends - starts,
        *null_columns,
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals. Return each result's first input index, start and end, sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return order[is_boundary[:-1]], starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def _distinct_pieces(pieces: pa.RecordBatch) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the distinct byte strings, the minimum rank of each, and the dictionary code of each piece."""
    encoded = pieces["piece"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ranks = np.full(len(encoded.dictionary), NULL_ID_RANK)
    np.minimum.at(min_ranks, codes, pieces["rank"].to_numpy())
    return Ragged.of_bytes(encoded.dictionary), min_ranks, codes


def _split_duplicates(pieces: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the pieces with the minimum rank for their content, and the rest as duplicate runs."""
    _, min_ranks, codes = _distinct_pieces(pieces)
    is_earliest = pieces["rank"].to_numpy() == min_ranks[codes]
    duplicate_idx = np.flatnonzero(~is_earliest)
    return pieces.filter(is_earliest), _build_repeat_runs(
        pieces,
        duplicate_idx,
        np.zeros_like(duplicate_idx),
        pieces["length"].to_numpy()[duplicate_idx],
    )


def _find_repeated_runs(pieces: DataFrame, min_bytes: int, n_buckets: int) -> DataFrame:
    """Search the packed batches in ``pieces`` and return (text_id, runs) for each text with bytes to remove."""

    def search_bucket(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        run_batches = (
            duplicates.select(_RUN_SCHEMA.names)
            for duplicates in _search_shards(packed_batches, min_bytes)
        )
        return (
            _bucket_by_text_id(runs, n_buckets)
            for runs in coalesce_batches(run_batches, _COMBINE_BATCH_BYTES)
        )

    def merge_runs(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = deserialize_batches(packed_batches, _RUN_SCHEMA)
        starts = (_factorize(runs["text_id"]) << 32) + runs["start"].to_numpy()
        first_idx, starts, ends = _merge_intervals(
            starts, starts + runs["length"].to_numpy()
        )
        boundaries = run_offsets(starts >> 32)
        merged = to_struct_array(
            start=starts.astype(np.int32), length=(ends - starts).astype(np.int32)
        )
        yield pa.record_batch(
            {
                "text_id": runs["text_id"].take(first_idx[boundaries[:-1]]),
                "runs": to_list_array(boundaries, merged),
            }
        )

    duplicates = map_buckets(pieces, search_bucket, PACKED_BATCH_SCHEMA)
    return map_buckets(
        duplicates,
        merge_runs,
        "text_id long, runs array<struct<start: int, length: int>>",
    )


def _search_shards(
    packed_batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a bucket's pieces into shards on anchor boundaries and search each shard for duplicates."""
    pieces = deserialize_batches(packed_batches, _PIECE_SCHEMA)
    yield pieces.filter(pieces["piece"].is_null())
    pieces = pieces.filter(pieces["piece"].is_valid())
    pieces, duplicates = _split_duplicates(pieces)
    yield duplicates
    # A piece whose anchor is now unique cannot match an earlier piece.
    pieces = pieces.take(_duplicate_key_indices(pieces["anchor"].to_numpy()))
    boundaries = run_offsets(pieces["anchor"].to_numpy())
    trimmed_batches = []
    for anchor_slice in iter_row_slices(
        lengths_to_offsets(pieces["length"].to_numpy())[boundaries], _SHARD_BYTES
    ):
        trimmed, duplicates = _split_duplicates(
            _trim_pieces(
                pieces[boundaries[anchor_slice.start] : boundaries[anchor_slice.stop]],
                min_bytes,
            )
        )
        trimmed_batches.append(trimmed)
        yield duplicates
    for shard in coalesce_batches(trimmed_batches, _SHARD_BYTES):
        yield _search_shard(shard, min_bytes)


def _trim_pieces(pieces: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Trim leading and trailing windows with a unique hash from each piece, since they cannot be duplicates."""
    shard = Ragged.of_bytes(pieces["piece"])
    hashes = np.concatenate(
        [
            _window_hashes(block, min_bytes)
            for _, block in shard.blocks(_HASH_BLOCK_BYTES)
        ]
    )
    candidates = np.sort(_duplicate_key_indices(hashes))
    window_offsets = lengths_to_offsets(shard.lengths - min_bytes + 1)
    boundaries = np.searchsorted(candidates, window_offsets)
    piece_idx = np.flatnonzero(np.diff(boundaries))
    first_window = candidates[boundaries[piece_idx]]
    last_window = candidates[boundaries[piece_idx + 1] - 1]
    offsets = first_window - window_offsets[piece_idx]
    lengths = last_window - first_window + min_bytes
    data = shard.cut(shard.offsets[piece_idx] + offsets, lengths).to_binary()
    trimmed = _slice_pieces(
        pieces, piece_idx, offsets, lengths, pieces["anchor"].take(piece_idx), data
    )

    other_starts = pieces["again"].take(piece_idx)
    n_other_starts = pc.list_value_length(other_starts).fill_null(0).to_numpy()
    shifted_starts = (
        other_starts.flatten().to_numpy() + offsets.repeat(n_other_starts)
    ).astype(np.int32)
    return trimmed.drop_columns("again").append_column(
        "again", to_list_array(lengths_to_offsets(n_other_starts), shifted_starts)
    )


def _search_shard(pieces: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Find the ranges covered by windows that also occur in an earlier document. Identical pieces must have equal rank."""
    shard, min_ranks, codes = _distinct_pieces(pieces)
    suffix_array = build_suffix_array(shard.values)
    matches_previous = build_plcp_array(shard.values, suffix_array) >= min_bytes
    group_ids = np.empty(len(suffix_array), np.int32)
    group_ids[suffix_array] = np.cumsum(~matches_previous[suffix_array], dtype=np.int32)

    window_starts = np.flatnonzero(shard.fits(min_bytes))
    group_ids = group_ids[window_starts]
    ranks = min_ranks.repeat(shard.lengths - min_bytes + 1)
    group_min_ranks = np.full(len(suffix_array) + 1, NULL_ID_RANK)
    np.minimum.at(group_min_ranks, group_ids, ranks)
    duplicate_starts = window_starts[ranks > group_min_ranks[group_ids]]

    boundaries = run_offsets(duplicate_starts - np.arange(len(duplicate_starts)))
    starts = duplicate_starts[boundaries[:-1]]
    lengths = np.diff(boundaries) + min_bytes - 1
    first_run = np.searchsorted(starts, shard.offsets)
    n_runs = np.diff(first_run)[codes]
    run_idx = concat_ranges(first_run[codes], n_runs)
    piece_idx = np.repeat(np.arange(len(pieces)), n_runs)
    return _build_repeat_runs(
        pieces,
        piece_idx,
        starts[run_idx] - shard.offsets[codes[piece_idx]],
        lengths[run_idx],
    )


def _remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Remove the possibly overlapping runs from each text, returning the remaining bytes and the merged runs."""
    block = Ragged.of_bytes(texts)
    text_idx = np.repeat(
        np.arange(len(block)), pc.list_value_length(runs).fill_null(0).to_numpy()
    )
    starts, lengths = (field.to_numpy() for field in runs.flatten().flatten())
    first_idx, starts, ends = _merge_intervals(
        (text_idx << 32) + starts, (text_idx << 32) + starts + lengths
    )
    text_idx = text_idx[first_idx]
    starts = starts.astype(np.int32)
    ends = ends.astype(np.int32)
    first_run = np.searchsorted(text_idx, np.arange(len(block) + 1))

    boundaries = (
        np.column_stack([starts, ends]) + block.offsets[text_idx, None]
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(block.values)),
    )
    remaining = Ragged(
        block.values[keep_mask],
        block.offsets - lengths_to_offsets(ends - starts)[first_run],
    )
    return to_struct_array(
        kept=remaining.to_binary(),
        removed=to_list_array(first_run, to_struct_array(start=starts, end=ends)),
    )
