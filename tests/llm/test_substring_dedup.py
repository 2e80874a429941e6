import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from hearthplan.llm.queries import suffix_array_dedup
from hearthplan.llm.queries_sql import REPEATED_BYTES_SQL
from hearthplan.llm.substring_dedup import remove_repeated_substrings
from hearthplan.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.llm.corpora import create_df, make_edge_case_rows, generate_text, rank
from tests.support import assert_same_rows, run_sql, count_shuffled_rows


@given(
    st.binary(max_size=80)
    | st.lists(st.sampled_from([b"\0", b"ab", b"a", b"aab", b"\xff"])).map(b"".join)
)
@example(b"mmiissiissiippii")
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_and_lcp_arrays_match_naive_sort(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected], expected)
    ]
    suffixes = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffixes.tolist() == expected
    assert (
        build_plcp_array(np.frombuffer(data, np.uint8), suffixes)[suffixes].tolist()
        == expected_lcp
    )


def test_suffix_sort_recursion_handles_alphabet_exceeding_16_bits():
    random_bytes = random.Random(1).randbytes(250_000)
    data = random_bytes + random_bytes[:1000]
    suffixes = build_suffix_array(np.frombuffer(data, np.uint8)).tolist()
    assert sorted(suffixes) == list(range(len(data)))
    assert all(
        data[a : a + 1001] < data[b : b + 1001] for a, b in zip(suffixes, suffixes[1:])
    )


def reference_substring_dedup(rows, min_bytes):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window, expected = {}, Counter()
    for doc_id, data in sorted(rows, key=lambda row: rank(row[0])):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + min_bytes], doc_id)
                != doc_id
            ):
                removed_mask[start : start + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        expected[
            doc_id,
            kept_bytes,
            tuple(run.span() for run in re.finditer(b"x+", removed_mask)),
        ] += 1
    return expected


def run_substring_dedup(spark, rows, *args):
    cleaned = remove_repeated_substrings(create_df(spark, rows), *args).collect()
    return Counter(
        (row.doc_id, bytes(row.kept), tuple(map(tuple, row.removed))) for row in cleaned
    )


def make_overlapping_texts():
    """Build texts from random substrings of one source, adding a shared passage to a third of them."""
    rng = random.Random(2)
    source = generate_text("source", 500)

    def sample_segment():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([20, 45, 48, 50, 52, 90, 200])
        ] + generate_text(rng.random(), 2)

    rows = [
        (
            rng.randrange(100, 300),
            sample_segment() + sample_segment() + sample_segment(),
        )
        for _ in range(150)
    ]
    return [
        (doc_id, text + generate_text("hot", 20) * (i % 3 == 0) + sample_segment())
        for i, (doc_id, text) in enumerate(rows)
    ]


@pytest.mark.parametrize("min_bytes, crowded_pieces", [(50, 1024), (50, 4), (7, 16)])
def test_dedup_matches_sliding_window_reference(
    either_spark, min_bytes, crowded_pieces
):
    rows = make_edge_case_rows() + make_overlapping_texts()
    assert run_substring_dedup(
        either_spark, rows, min_bytes, crowded_pieces
    ) == reference_substring_dedup(rows, min_bytes)


def test_duplicate_requires_50_byte_match_in_single_earlier_document(spark):
    run = "".join(map(chr, range(65, 115)))
    rows = [
        (1, "1" * 50 + run[:25]),
        (2, run[25:] + "2" * 50),
        (3, f"3{run}3"),
        (4, f"4{run[1:]}4"),
        (5, f"5{run}5"),
    ]
    assert {doc_id: spans for doc_id, _, spans in run_substring_dedup(spark, rows)} == {
        1: (),
        2: (),
        3: (),
        4: (),
        5: ((1, 51),),
    }


def test_removes_every_duplicate_occurrence_regardless_of_context(spark):
    passages = [generate_text(f"passage {i}", 20)[: 48 + i] for i in range(20)]
    rows = [(1, "".join(f"<{passage}>" for passage in passages))]
    rows += [(2 + i, f"[{passage}]" * 4) for i, passage in enumerate(passages)]
    assert run_substring_dedup(spark, rows) == reference_substring_dedup(rows, 50)


def test_shuffled_row_count_does_not_scale_with_duplicate_length(spark):
    def measure_shuffle(n_words):
        rows = [
            (doc_id, f"{doc_id} {generate_text(doc_id % 5, n_words)}")
            for doc_id in range(20)
        ]
        return count_shuffled_rows(
            spark, lambda session: remove_repeated_substrings(create_df(session, rows))
        )

    assert 0 < measure_shuffle(3000) < 2 * measure_shuffle(300)


def test_query_counts_match_reference_sql(spark, folders):
    counts_df = suffix_array_dedup(spark, folders["supplied"]).drop("kept_sha256")
    assert_same_rows(counts_df, run_sql(REPEATED_BYTES_SQL, folders["supplied"]))
