"""Detect documents that contain benchmark items, including partial or reordered copies, using greedy string tiling.

A *seed* is the hash of an n-gram of ``min_tile_words`` words. Every tile consists of shared seeds.

1. Reduce each document to an *excerpt*: the words covered by seeds that pass a Bloom filter of the benchmark.
2. Join excerpts to items on their seeds, keeping only candidate pairs that could reach the coverage threshold.
3. Tile each candidate pair. Coverage is the fraction of the item's words that the tiles cover.

Steps 1 and 2 have no false negatives. The benchmark can be any size: only the filter, at most 16 MB, is broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hearthplan.llm.blocks import (
    Ragged,
    RollingHash,
    Words,
    to_list_array,
    map_texts,
    to_struct_array,
)
from hearthplan.llm.corpus import (
    left_join_column,
    unique_row_key,
    settle,
    share,
    text_or_empty,
    unique_column_name,
)
from hearthplan.llm.tiling import IndexedText
from hearthplan.operators.skew import salted_join, lookup_join

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5

_FILTER_BITS_PER_SEED = 2**12
_LARGEST_FILTER_BITS = 2**27
# Seeds found in more items than this are treated as boilerplate, such as a prefix shared by every question.
_COMMON_SEED_ITEM_THRESHOLD = 8
_TILES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["item_word", "doc_word", "n_words"], pa.int32()))
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return (doc_id, item_id, coverage, tiles) where a document covers at least ``min_coverage`` of an item's words.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of letters and digits, with ASCII
    letters lowercased, so punctuation and spacing are ignored. Each tile has zero-based word offsets into the item
    and the document. Null texts and texts shorter than ``min_tile_words`` never match. Duplicate rows count once.
    """
    return _compute_matches(docs, benchmark, min_tile_words, min_coverage).drop(
        "document", "item"
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``contaminated`` and ``n_items``, the match count from :func:`find_benchmark_matches`, to every row.

    Also add ``item_id`` and ``coverage`` of the highest-coverage match (smallest id on ties), or null if none.
    """
    best_match = F.min_by(
        F.struct("item_id", "coverage"), F.struct(-F.col("coverage"), "item")
    )
    summary_agg = F.struct(F.count("*").alias("n_items"), best_match.alias("best"))
    summaries = (
        _compute_matches(docs, benchmark, min_tile_words, min_coverage)
        .groupBy("document")
        .agg(summary_agg)
    )
    temp_name = unique_column_name(docs)
    summary = F.col(temp_name)
    new_columns = {
        "contaminated": summary.isNotNull(),
        "n_items": F.coalesce(summary["n_items"], F.lit(0)),
        "item_id": summary["best"]["item_id"],
        "coverage": summary["best"]["coverage"],
    }
    return (
        left_join_column(docs, unique_row_key(), settle(summaries), temp_name)
        .withColumns(new_columns)
        .drop(temp_name)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows matched by :func:`find_benchmark_matches` and return the rest unchanged."""
    key = unique_column_name(docs)
    matched = _compute_matches(docs, benchmark, min_tile_words, min_coverage).select(
        F.col("document").alias(key)
    )
    return lookup_join(
        docs.withColumn(key, unique_row_key()),
        settle(matched.distinct()),
        [key],
        "anti",
    ).drop(key)


def _compute_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, min_coverage: float
) -> DataFrame:
    if ngram_size < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile_words must be positive, and min_coverage above 0 and at most 1."
        )
    items = _prepare_benchmark_items(benchmark, ngram_size)
    item_seeds = _select_join_seeds(items, ngram_size, min_coverage)
    excerpts = _extract_excerpts(docs, _build_seed_filter(items), ngram_size)

    doc_seeds = excerpts.select(
        "document", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    max_coverage = (F.sum("reach") + F.first("stock_reach")) / F.first("n_words")
    pairs = (
        salted_join(doc_seeds, item_seeds, ["seed"])
        .groupBy("document", "item")
        .agg(max_coverage.alias("bound"))
    )
    pairs = settle(pairs.where(F.col("bound") >= min_coverage).drop("bound"))
    candidate_excerpts = excerpts.drop("seeds").join(
        pairs.select("document").distinct(), "document", "semi"
    )
    tiled = _tile_pairs(
        candidate_excerpts,
        lookup_join(pairs, items.drop("seeds"), ["item"]),
        ngram_size,
    )
    coverage = F.aggregate(
        "tiles", F.lit(0), lambda acc, tile: acc + tile["n_words"]
    ) / F.col("n_item_words")
    tiled = tiled.select(
        "document", "item", "doc_id", "item_id", coverage.alias("coverage"), "tiles"
    )
    return settle(tiled.where(F.col("coverage") >= min_coverage))


def _tile_pairs(excerpts: DataFrame, pairs: DataFrame, ngram_size: int) -> DataFrame:
    """Compute ``tiles`` for each pair. Each excerpt is shuffled and indexed once, then matched against its items.

    A join would duplicate the excerpt per item, which is quadratic for a document containing a whole benchmark.
    """
    passthrough_columns = ["document", "item", "item_id", "n_item_words"]

    def tile_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, tiles = [], []
            for row in batch.select(
                ["doc_id", "words", "places", "item_words"]
            ).to_struct_array():
                if row["words"].is_valid:
                    doc_id, positions = (
                        row["doc_id"].as_py(),
                        row["places"].values.to_numpy(),
                    )
                    excerpt = IndexedText(row["words"].as_py(), ngram_size)
                else:
                    item_tiles = excerpt.tiles(row["item_words"].as_py())
                    tiles.append(
                        [
                            (tile.item_start, positions[tile.text_start], tile.length)
                            for tile in item_tiles
                        ]
                    )
                    doc_ids.append(doc_id)
            result = batch.select(passthrough_columns).filter(batch["words"].is_null())
            result = result.append_column(
                "doc_id", pa.array(doc_ids, batch["doc_id"].type)
            )
            yield result.append_column("tiles", pa.array(tiles, _TILES_TYPE))

    pairs = pairs.withColumn("n_item_words", F.size("item_words"))
    combined = excerpts.unionByName(pairs, allowMissingColumns=True)
    schema = (
        combined.select(*passthrough_columns, "doc_id")
        .schema.toNullable()
        .add("tiles", from_arrow_type(_TILES_TYPE))
    )
    sorted_rows = combined.repartition("document").sortWithinPartitions(
        "document", F.col("words").isNull()
    )
    return sorted_rows.mapInArrow(tile_partition, schema)


def _extract_seeds(words: Ragged, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of the seeds in a block of words."""
    starts = np.flatnonzero(words.fits(ngram_size))
    return starts, RollingHash(words.values).grams(ngram_size).view(np.int64)[starts]


def _prepare_benchmark_items(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Deduplicate and tokenize the benchmark into (item, item_id, item_words, seeds), with one seed per n-gram."""

    def tokenize(texts: Ragged) -> pa.Array:
        words = Words.of(texts).hashed()
        starts, seeds = _extract_seeds(words, ngram_size)
        return to_struct_array(
            item_words=to_list_array(words.offsets, words.values.view(np.int64)),
            seeds=to_list_array(np.searchsorted(starts, words.offsets), seeds),
        )

    items = benchmark.select(
        unique_row_key("item_id").alias("item"),
        "item_id",
        text_or_empty().alias("text"),
    ).distinct()
    tokens = map_texts("text", tokenize, "item_words array<long>, seeds array<long>")
    return settle(
        items.withColumn("tokens", tokens).select("item", "item_id", "tokens.*")
    )


def _select_join_seeds(
    items: DataFrame, ngram_size: int, min_coverage: float
) -> DataFrame:
    """Select the seeds to use as join keys for each item, with ``reach``: the most item words a seed can cover.

    Common seeds would cause a many-to-many join explosion. If an item's common seeds cannot reach the threshold
    on their own, they are excluded from the join and added to each pair's upper bound as ``stock_reach`` instead.
    """
    exploded = items.select(
        "item",
        F.size("item_words").alias("n_words"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    covered = F.array_distinct(
        F.flatten(
            F.collect_list(F.sequence("start", F.col("start") + (ngram_size - 1)))
        )
    )
    seeds = settle(
        exploded.groupBy("item", "n_words", "seed").agg(covered.alias("covered"))
    )
    common_seeds = (
        seeds.groupBy("seed")
        .agg(F.count("*").alias("n_items"))
        .where(F.col("n_items") > _COMMON_SEED_ITEM_THRESHOLD)
    )
    seeds = lookup_join(seeds, common_seeds, ["seed"], "left")
    common_coverage = (
        seeds.where("n_items IS NOT NULL")
        .groupBy("item", "n_words")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias(
                "stock_reach"
            )
        )
        .where(F.col("stock_reach") / F.col("n_words") < min_coverage)
    )
    joined = seeds.join(common_coverage, ["item", "n_words"], "left").where(
        "n_items IS NULL OR stock_reach IS NULL"
    )
    return settle(
        joined.select(
            "seed", "item", "n_words", F.size("covered").alias("reach"), "stock_reach"
        ).fillna(0)
    )


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of all benchmark seeds, packed into 64-bit integers."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    n_bits = min(
        _FILTER_BITS_PER_SEED << seeds.count().bit_length(), _LARGEST_FILTER_BITS
    )
    slot = F.shiftright(F.col("seed").bitwiseAND(n_bits - 1), 6).alias("slot")
    slot_masks = (
        seeds.groupBy(slot)
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, np.int64)
    bits[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bits


def _extract_excerpts(
    docs: DataFrame, seed_filter: np.ndarray, ngram_size: int
) -> DataFrame:
    """For each document with filter hits, return those seeds, their words (null marks a gap) and the word positions."""
    broadcast_filter = share(docs.sparkSession, seed_filter)

    def build_excerpts(texts: Ragged) -> pa.Array:
        words = Words.of(texts).hashed()
        bits = broadcast_filter.value
        starts, seeds = _extract_seeds(words, ngram_size)
        hits = np.flatnonzero(bits.take(seeds >> 6 & len(bits) - 1) >> (seeds & 63) & 1)
        covered = np.unique(starts[hits, None] + np.arange(ngram_size))
        run_ends = np.flatnonzero(np.diff(covered) > 1)
        positions = np.insert(covered, run_ends + 1, covered[run_ends])
        is_gap = np.diff(positions, prepend=-1) == 0
        offsets = np.searchsorted(positions, words.offsets)
        return to_struct_array(
            seeds=to_list_array(
                np.searchsorted(starts[hits], words.offsets), seeds[hits]
            ),
            words=to_list_array(
                offsets, pa.array(words.values.view(np.int64)[positions], mask=is_gap)
            ),
            places=to_list_array(
                offsets,
                (positions - words.offsets[words.row_at(positions)]).astype(np.int32),
            ),
        )

    excerpt = map_texts(
        text_or_empty(),
        build_excerpts,
        "seeds array<long>, words array<long>, places array<int>",
    )
    # Materialize before filtering, or Spark would evaluate the UDF twice: for the filter and for the projection.
    all_excerpts = settle(
        docs.select(
            unique_row_key().alias("document"), "doc_id", excerpt.alias("found")
        )
    )
    nonempty_excerpts = all_excerpts.select("document", "doc_id", "found.*").where(
        F.size("seeds") > 0
    )
    return settle(nonempty_excerpts.dropDuplicates(["document"]))
