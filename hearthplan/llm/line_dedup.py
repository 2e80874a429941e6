"""Deduplicate multi-line passages across a corpus using content-defined chunks and long runs of lines.

A rolling hash is computed over the line hashes, and the text is split at its local minima. Each boundary
depends only on a few neighboring lines, so a duplicate passage is split the same way wherever it occurs.
However, the chunks at either end may include unrelated lines, and a short passage has no interior chunks.

To handle this, the shortest long runs starting and ending at each line are also checked. Those contained
in a duplicate long run cover it completely. Hashes only select candidates, which are then compared byte
for byte. The implementation is pure Spark SQL.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.llm.corpus import (
    left_join_column,
    unique_row_key,
    settle,
    text_or_empty,
    unique_column_name,
)
from hearthplan.operators.skew import lookup_join, split_by_candidate_keys

# Keep empty lines attached to the preceding line.
_LINE_BREAK = r"\n(?!\n)"
_WHITESPACE = " \t\n\x0b\f\r"


def split_into_chunks(text: Column | str, window: int = 2, radius: int = 1) -> Column:
    """Split text into an array of chunks that reproduce it when joined with newlines. Null input returns null.

    The rolling hash (a cyclic polynomial) covers ``window`` lines. A chunk ends at a line where the hash is
    lower than at the ``radius`` lines on either side, so chunks average ``2 * radius + 1`` lines.
    Only single-line text produces a single-line chunk.
    """

    def build_chunks(lines: Column) -> Column:
        return F.transform(
            _chunk_spans(lines, window, radius), lambda span: _span_text(lines, span)
        )

    return _let(F.split(text, _LINE_BREAK), build_chunks)


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, over_words: int = 50
) -> DataFrame:
    """Remove chunks and long runs of lines from ``text`` that exactly duplicate an earlier one in the corpus.

    Occurrences are ordered by document id, then by start position; different texts with the same id are
    ordered by hash. A chunk or run must have at least two non-blank lines, and a run is long if it has
    more than ``over_words`` words. All rows are returned, with ``n_chars_removed`` and
    ``n_chunks_removed`` (the number of chunks partly or fully removed). Fully removed text becomes an empty
    string, and null text stays null. Duplicate rows count as one document and are not deduplicated
    against each other.
    """
    temp_col = unique_column_name(docs)
    deduped_text = F.col(temp_col)["text"]
    n_removed = F.col(temp_col)["n_removed"]
    output_cols = {
        "text": F.coalesce(deduped_text, "text"),
        "n_chunks_removed": F.coalesce(n_removed, F.lit(0)).cast("long"),
        "n_chars_removed": F.coalesce(
            F.length("text") - F.length(deduped_text), F.lit(0)
        ).cast("long"),
    }
    return (
        _with_deduplicated_text(docs, window, radius, over_words, temp_col)
        .withColumns(output_cols)
        .drop(temp_col)
    )


def drop_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, over_words: int = 50
) -> DataFrame:
    """Deduplicate like :func:`remove_repeated_chunks`, but add no columns and drop rows whose text is fully removed."""
    temp_col = unique_column_name(docs)
    deduped_text = F.col(temp_col)["text"]
    # Filter by exploding a zero- or one-element array to avoid computing the deduplicated text twice.
    texts = F.when(deduped_text == "", F.array()).otherwise(
        F.array(F.coalesce(deduped_text, "text"))
    )
    return (
        _with_deduplicated_text(docs, window, radius, over_words, temp_col)
        .withColumn("text", F.explode(texts))
        .drop(temp_col)
    )


def _with_deduplicated_text(
    docs: DataFrame, window: int, radius: int, over_words: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, a struct of the deduplicated text and affected chunk count (null if no duplicates)."""
    if over_words < 1:
        raise ValueError(
            f"over_words must be at least 1, which takes in every run of two lines: {over_words}"
        )

    def remove_duplicate_lines(lines: Column) -> Column:
        def build_result(removed_indices: Column) -> Column:
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
            )
            chunk_sizes = F.transform(
                _chunk_spans(lines, window, radius),
                lambda span: span["stop"] - span["first"],
            )
            affected_chunks = _let(
                _group_indices(chunk_sizes),
                lambda chunk_ids: F.transform(removed_indices, lambda i: chunk_ids[i]),
            )
            return F.struct(
                _join_lines(lines, kept_indices).alias("text"),
                F.size(F.array_distinct(affected_chunks)).alias("n_removed"),
            )

        return _let(_covered_lines(F.col(output_col)), build_result)

    # Compute the document key before exploding to avoid rehashing the text for every span.
    texts = docs.select(
        unique_row_key().alias("document"), text_or_empty().alias("text")
    )
    duplicate_spans = _find_repeated_spans(texts, window, radius, over_words)
    result = F.when(
        F.col(output_col).isNotNull(),
        _let(F.split(text_or_empty(), _LINE_BREAK), remove_duplicate_lines),
    )
    # Most documents contain no duplicates and can skip the shuffle.
    keyed_docs = docs.select(
        unique_row_key().alias("document"), F.struct("*").alias("row")
    )
    candidate_docs, unchanged_docs = split_by_candidate_keys(
        keyed_docs, duplicate_spans, "document"
    )
    deduped_docs = left_join_column(
        candidate_docs.select("row.*"), unique_row_key(), duplicate_spans, output_col
    ).withColumn(output_col, result)
    return deduped_docs.union(unchanged_docs.select("row.*", F.lit(None)))


def _find_repeated_spans(
    texts: DataFrame, window: int, radius: int, over_words: int
) -> DataFrame:
    """Return the sorted spans of chunks and long runs seen earlier in the corpus, per affected document."""
    doc_lines = F.split("text", _LINE_BREAK)

    def hash_spans(lines: Column) -> Column:
        def hash_span(span: Column) -> Column:
            return F.struct(
                span.alias("span"),
                _digest(_span_text(lines, span), span["is_run"]).alias("digest"),
            )

        return F.transform(
            F.concat(
                _chunk_spans(lines, window, radius), _run_spans(lines, over_words)
            ),
            hash_span,
        )

    def extract_passages(lines: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: F.struct(
                span.alias("span"), _span_text(lines, span).alias("passage")
            ),
        )

    # Runs overlap, so limit shuffle size by shuffling text only for spans with a duplicate hash.
    span_hashes = settle(
        texts.select("document", F.inline(_let(doc_lines, hash_spans)))
    )
    duplicate_hashes = settle(
        span_hashes.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidate_spans = lookup_join(span_hashes, duplicate_hashes, ["digest"], "semi")
    candidate_spans = settle(
        candidate_spans.groupBy("document").agg(F.collect_set("span").alias("spans"))
    )
    candidate_docs, _ = split_by_candidate_keys(texts, candidate_spans, "document")
    passages = settle(
        lookup_join(candidate_docs, candidate_spans, ["document"])
        .select("document", F.inline(_let(doc_lines, extract_passages)))
        .filter(F.btrim("passage", F.lit(" \t\r\n")).contains("\n"))
        .select(F.struct("document", "span").alias("place"), "passage", "span.is_run")
    )
    bounds = passages.groupBy("passage", "is_run").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    repeated_passages = settle(
        bounds.filter(F.col("first") != F.col("last")).drop("last")
    )
    duplicates = lookup_join(passages, repeated_passages, ["passage", "is_run"]).filter(
        "place > first"
    )
    return settle(
        duplicates.groupBy("place.document").agg(
            F.sort_array(F.collect_set("place.span")).alias("spans")
        )
    )


def _chunk_spans(lines: Column, window: int, radius: int) -> Column:
    """Return the span of each content-defined chunk."""

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(_: Column, i: Column) -> Column:
            terms = [
                _rotate_left(F.coalesce(F.get(line_hashes, i - lag), F.lit(0)), lag)
                for lag in range(window)
            ]
            return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

        return F.transform(line_hashes, hash_window)

    def find_boundaries(rolling_hashes: Column) -> Column:
        n_lines = F.size(rolling_hashes)

        def is_boundary(pos: Column) -> Column:
            neighbors = [
                F.get(rolling_hashes, pos - 1 + offset)
                for offset in range(-radius, radius + 1)
                if offset
            ]
            is_local_min = pos.between(2, n_lines - 2) & (
                F.get(rolling_hashes, pos - 1) < F.least(*neighbors)
            )
            return (pos == 0) | (pos == n_lines) | is_local_min

        return F.filter(F.sequence(F.lit(0), n_lines), is_boundary)

    def build_spans(boundaries: Column) -> Column:
        return F.transform(
            F.slice(boundaries, 2, F.size(boundaries)),
            lambda stop, i: _make_span(boundaries[i], stop, is_run=False),
        )

    line_hashes = F.transform(lines, lambda line: F.xxhash64(line))
    return _let(
        _let(_let(line_hashes, compute_rolling_hashes), find_boundaries), build_spans
    )


def _run_spans(lines: Column, over_words: int) -> Column:
    """Return the spans of the shortest long runs that start or end at each non-blank line."""

    # Cap each line's count at ``over_words`` so that a long run always spans at least two lines.
    def count_words(line: Column) -> Column:
        trimmed = F.trim(line, F.lit(_WHITESPACE))
        return F.when(
            line.rlike(r"\S"), F.size(F.split(trimmed, r"\s+", over_words))
        ).otherwise(0)

    def find_runs(word_to_line: Column) -> Column:
        def is_line_boundary(word_idx: Column) -> Column:
            return ~F.get(word_to_line, word_idx).eqNullSafe(
                F.get(word_to_line, word_idx - 1)
            )

        # Pack start and length into one long: array_distinct takes linear time for numbers, but not for structs.
        def encode_run(word_idx: Column) -> Column:
            first = F.get(word_to_line, word_idx)
            last = F.get(word_to_line, word_idx + over_words)
            return F.shiftleft(first.cast("long"), 32) + (last - first + 1)

        boundaries = F.filter(
            F.sequence(F.lit(0), F.size(word_to_line)), is_line_boundary
        )
        run_pairs = F.transform(
            boundaries, lambda i: F.array(encode_run(i), encode_run(i - over_words - 1))
        )
        return F.array_compact(F.array_distinct(F.flatten(run_pairs)))

    def decode_run(encoded_run: Column) -> Column:
        first = F.shiftright(encoded_run, 32).cast("int")
        return _make_span(first, first + (encoded_run % 2**32).cast("int"), is_run=True)

    return F.transform(
        _let(_group_indices(F.transform(lines, count_words)), find_runs), decode_run
    )


def _make_span(first: Column, stop: Column, is_run: bool) -> Column:
    return F.struct(
        first.alias("first"), stop.alias("stop"), F.lit(is_run).alias("is_run")
    )


def _span_text(lines: Column, span: Column) -> Column:
    """Return the text of a span. Runs have trailing line breaks stripped so they do not affect matching."""
    text = _join_lines(lines, F.sequence(span["first"], span["stop"] - 1))
    last_line = lines[span["stop"] - 1]
    needs_trim = span["is_run"] & (last_line.endswith("\n") | last_line.endswith("\r"))
    return F.when(needs_trim, F.rtrim(text, F.lit("\r\n"))).otherwise(text)


def _covered_lines(spans: Column) -> Column:
    """Return the line indices covered by sorted ``spans``, skipping most overlap between consecutive spans."""

    def expand_span(span: Column, i: Column) -> Column:
        last = span["stop"] - 1
        return F.sequence(
            F.least(F.greatest(span["first"], F.get(spans, i - 1)["stop"]), last), last
        )

    return F.flatten(F.transform(spans, expand_span))


def _group_indices(sizes: Column) -> Column:
    """Return each element's group index, given the sizes of consecutive groups."""
    return F.flatten(F.transform(sizes, lambda size, i: F.array_repeat(i, size)))


def _join_lines(lines: Column, indices: Column) -> Column:
    return F.array_join(F.transform(indices, lambda i: lines[i]), "\n")


def _digest(passage: Column, is_run: Column) -> Column:
    return F.xxhash64(passage, is_run)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it per element."""
    return F.transform(F.array(value), body)[0]


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )
