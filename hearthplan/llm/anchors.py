"""Hamming-distance similarity join of 64-bit fingerprints, using anchor points (Afrati et al., 2012).

The anchors are the codewords of a covering code, so every word has a home anchor within the covering radius.
Each fingerprint is also replicated as a probe to every anchor within the radius plus the threshold. By the
triangle inequality, these include the home anchor of every matching fingerprint, where the pair is compared.

The code is applied to each 32-bit half, since one half of a matching pair differs in at most half the
allowed bits. It is the Hamming code of length 31 with a free 32nd bit: 2**27 anchors, covering radius 1.
At distance 3 a fingerprint probes 33 anchors, whereas such a code over all 64 bits would need over 10,000.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.llm.blocks import (
    coalesce_batches,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    iter_row_slices,
    split_last_group,
)
from hearthplan.operators.skew import small_lookup_join

COVERING_RADIUS = 1
_HALF_BITS = 32
# Column ``i`` of the code's parity-check matrix, as a 5-bit number. Anchors are the words with syndrome zero.
_PARITY_CHECKS = [(bit + 1) % _HALF_BITS for bit in range(_HALF_BITS)]

# Expected number of sampled probe rows for an anchor that exactly fills one cell.
_SAMPLES_PER_CELL = 16
_COMPARISON_BATCH_SIZE = 2**20
_BATCH_BYTES = 2**22


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, rows_per_cell: int = 1024
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all distinct ``fingerprint`` pairs within ``max_distance``.

    Every matching pair is found, but each task emits only a spanning forest of its pairs.
    A skewed anchor with more than about ``rows_per_cell`` probe rows is salted across a grid of cells,
    in which each home row is compared with each probe row once. ``fingerprints`` is scanned twice.
    """
    # The sample only determines how many cells an anchor is split into.
    fraction = min(1.0, _SAMPLES_PER_CELL / rows_per_cell)

    def estimate_cell_count(condition: Column) -> Column:
        return F.greatest(
            F.ceil(F.count_if(condition) / (fraction * rows_per_cell)), F.lit(1)
        )

    is_home = F.col("resident")
    sampled = assign_anchors(fingerprints.sample(fraction, seed=1), max_distance)
    grids = sampled.groupBy("anchor").agg(
        estimate_cell_count(is_home).alias("height"),
        estimate_cell_count(~is_home).alias("width"),
    )
    assignments = small_lookup_join(
        assign_anchors(fingerprints, max_distance),
        grids.filter("width > 1"),
        ["anchor"],
        "left",
    )

    height, width = (
        F.coalesce(dimension, F.lit(1)) for dimension in ("height", "width")
    )
    replica_index = F.explode(
        F.sequence(F.lit(0), F.when(is_home, width).otherwise(height) - 1)
    )
    grid_row = F.when(is_home, F.pmod(F.xxhash64("fingerprint"), height)).otherwise(
        F.col("across")
    )
    grid_column = F.when(is_home, F.col("across")).otherwise(
        F.pmod(F.xxhash64("fingerprint"), width)
    )
    cells = assignments.withColumn("across", replica_index).select(
        F.xxhash64("anchor", grid_row, grid_column).alias("cell"),
        "fingerprint",
        "resident",
    )

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in coalesce_batches(batches, _BATCH_BYTES):
            complete, *pending = split_last_group(
                pa.concat_batches([*pending, batch]), "cell"
            )
            yield _compare_in_cells(complete, max_distance)
        for last_group in pending:
            yield _compare_in_cells(last_group, max_distance)

    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(build_partition_edges, "a long, b long")
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (fingerprint, anchor, resident) rows for the home anchor and probed anchors of each 32-bit half.

    ``resident`` is true for home rows and false for probe rows.
    """
    fingerprint = F.col("fingerprint")
    halves = F.array(
        fingerprint.bitwiseAND(2**_HALF_BITS - 1),
        F.shiftrightunsigned(fingerprint, _HALF_BITS),
    )
    flip_masks = _flip_masks_by_syndrome(COVERING_RADIUS + max_distance // 2)[
        _syndrome(F.col("word"))
    ]
    return (
        fingerprints.select("fingerprint", F.posexplode(halves).alias("half", "word"))
        .select("*", F.posexplode(flip_masks).alias("nth", "move"))
        .select(
            "fingerprint",
            (F.col("word").bitwiseXOR(F.col("move")) * 2 + F.col("half")).alias(
                "anchor"
            ),
            (F.col("nth") == 0).alias("resident"),
        )
    )


def _syndrome(word: Column) -> Column:
    masks = [
        sum(1 << bit for bit, check in enumerate(_PARITY_CHECKS) if check >> row & 1)
        for row in range(5)
    ]
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * 2**row
        for row, mask in enumerate(masks)
    )


def _flip_masks_by_syndrome(radius: int) -> Column:
    """Return XOR masks indexed by syndrome: the home anchor's mask, then one for every anchor within ``radius``."""
    masks_by_syndrome = [[] for _ in _PARITY_CHECKS]
    for weight in range(radius + 1):
        for bits in combinations(range(_HALF_BITS), weight):
            masks_by_syndrome[
                reduce(xor, (_PARITY_CHECKS[bit] for bit in bits), 0)
            ].append(f"{sum(1 << bit for bit in bits)}L")
    array_exprs = [
        f"array({', '.join([masks[0], *masks])})" for masks in masks_by_syndrome
    ]
    return F.expr(f"array({', '.join(array_exprs)})")


def _compare_in_cells(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare home rows with probe rows in each cell, and link each fingerprint to the smallest in its component."""
    fingerprints = batch["fingerprint"].to_numpy()
    is_home = batch["resident"].to_numpy(zero_copy_only=False)
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    home_rows = np.flatnonzero(is_home)
    probe_rows = np.flatnonzero(~is_home)
    cell_offsets = run_offsets(batch["cell"].to_numpy())
    cell_indices = np.searchsorted(cell_offsets, home_rows, side="right") - 1
    probe_offsets = np.searchsorted(probe_rows, cell_offsets)
    probe_starts = probe_offsets[cell_indices]
    n_probes = np.diff(probe_offsets)[cell_indices]

    root = np.arange(len(nodes))
    for chunk in iter_row_slices(lengths_to_offsets(n_probes), _COMPARISON_BATCH_SIZE):
        a = np.repeat(home_rows[chunk], n_probes[chunk])
        b = probe_rows[concat_ranges(probe_starts[chunk], n_probes[chunk])]
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        root = _union_components(root, node_ids[a[is_match]], node_ids[b[is_match]])
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[root[non_roots]]})


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots_differ := root[a] != root[b]).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
