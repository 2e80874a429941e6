import random

import numpy as np
import pytest

from hearthplan.llm.blocks import RollingHash, sliding_window_argmin
from hearthplan.llm.winnowing import (
    NGRAM_SIZE,
    WINDOW,
    jaccard_similarity,
    winnow,
    with_fingerprints,
)
from tests.llm.corpora import create_df, make_edge_case_rows, generate_text
from tests.support import physical_plan


def reference_winnow(text, ngram_size, window_size):
    def hash_ngram(ngram):
        return int(RollingHash(np.array(list(map(ord, ngram)))).grams(len(ngram))[0])

    if not text:
        return []
    hashes = [
        hash_ngram(text[start : start + ngram_size])
        for start in range(max(len(text) - ngram_size + 1, 1))
    ]
    windows = [
        range(len(hashes))[start : start + window_size]
        for start in range(max(len(hashes) - window_size + 1, 1))
    ]
    selected_positions = {
        min(positions, key=lambda pos: (hashes[pos] >> 32, -pos))
        for positions in windows
    }
    return [(hashes[pos], pos) for pos in sorted(selected_positions)]


@pytest.mark.parametrize("gram, window", [(NGRAM_SIZE, WINDOW), (3, 4), (1, 1)])
def test_fingerprints_are_rightmost_window_minima(either_spark, gram, window):
    rows = make_edge_case_rows()[:-1] + [
        (100 + length, generate_text(length, 20)[:length]) for length in range(40)
    ]
    for row in with_fingerprints(create_df(either_spark, rows), gram, window).collect():
        actual = [(value % 2**64, pos) for value, pos in zip(row.hashes, row.positions)]
        assert actual == reference_winnow(row.text, gram, window)


def test_selected_positions_match_published_example():
    hashes = (
        np.array(
            [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98],
            np.uint64,
        )
        << 32
    )
    assert sorted(set(sliding_window_argmin(hashes, 4))) == [3, 6, 8, 11, 15]


def test_locates_shared_substrings_at_guarantee_threshold_in_long_text(spark):
    long_text = generate_text("long", 60_000)
    length = NGRAM_SIZE + WINDOW - 1
    rng = random.Random(1)
    starts = [
        0,
        len(long_text) - length,
        *rng.sample(range(len(long_text) - length), 100),
    ]
    rows = [(-1, long_text)] + [
        (start, "#🙂#" + long_text[start : start + length] + "###") for start in starts
    ]
    fingerprints = {
        row.doc_id: set(zip(row.hashes, row.positions))
        for row in with_fingerprints(create_df(spark, rows)).collect()
    }
    for start in starts:
        assert fingerprints[-1] & {
            (value, pos - 3 + start) for value, pos in fingerprints[start]
        }


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c, d = (generate_text(seed, 500) for seed in "abcd")
    pairs = [
        (a + b, a + b),
        (a + b, b + a),
        (a + b, a + c),
        (a + b, c + d),
        (a, ""),
        (None, ""),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarity_df = pairs_df.select(
        jaccard_similarity(winnow("one")["hashes"], winnow("other")["hashes"])
    )
    assert [row[0] for row in similarity_df.collect()] == pytest.approx(
        [1, 1, 1 / 3, 0, 0, 1], abs=0.03
    )
    assert "Exchange" not in physical_plan(similarity_df)
