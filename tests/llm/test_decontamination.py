import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from hearthplan.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    with_contamination,
)
from hearthplan.llm.tiling import IndexedText, greedy_string_tiling
from tests.llm.corpora import (
    collect_multiset,
    create_benchmark_df,
    create_df,
    make_edge_case_rows,
    generate_text,
)

TOKEN_LISTS = st.lists(st.integers(-1, 1), max_size=30)


def reference_greedy_tiling(item, text, min_length):
    item, text, tiles = list(item), list(text), []

    def get_match_length(i, t):
        length = 0
        while (
            i + length < len(item)
            and t + length < len(text)
            and item[i + length] == text[t + length]
        ):
            length += 1
        return length

    while True:
        matches = [
            (-get_match_length(i, t), i, t)
            for i in range(len(item))
            for t in range(len(text))
            if item[i] == text[t]
        ]
        neg_length, i, t = min(matches, default=(0, 0, 0))
        if -neg_length < min_length:
            return tuple(tiles)
        tiles.append((i, t, -neg_length))
        item[i : i - neg_length], text[t : t - neg_length] = [
            "marked item"
        ] * -neg_length, ["marked text"] * -neg_length


@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
@settings(deadline=None, database=None, max_examples=400)
def test_greedy_string_tiling_matches_reference(item, text, min_length):
    assert tuple(
        greedy_string_tiling(item, text, min_length)
    ) == reference_greedy_tiling(item, text, min_length)


@given(
    st.lists(TOKEN_LISTS, max_size=3),
    st.lists(st.sampled_from([-1, 0, 1, 2, None]), max_size=40),
    st.integers(1, 4),
)
@settings(deadline=None, database=None, max_examples=300)
def test_indexed_text_with_gaps_matches_reference_for_each_item(
    items, text, min_length
):
    indexed_text = IndexedText(text, min_length)
    for item in items:
        assert tuple(indexed_text.tiles(item)) == reference_greedy_tiling(
            item, text, min_length
        )


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def test_seed_join_matches_all_pairs_tiling(either_spark):
    rng = random.Random(3)
    common_prefix = "Which of the following is true of"
    items = [
        (n, f"{common_prefix} {generate_text(f'item {n}', 2 + 2 * n)}")
        for n in range(12)
    ]
    items += [
        (None, generate_text("unnumbered", 12)),
        (20, None),
        (21, "one"),
        (22, "same " * 9),
        (3, generate_text("other", 20)),
    ]

    def generate_contaminated_text():
        words = rng.choice(items[:12])[1].split()
        fragments = [
            " ".join(words[start : start + rng.randint(3, 9)])
            for start in rng.sample(range(len(words)), 4)
        ]
        return f" {generate_text(rng.random(), rng.randint(0, 2))} ".join(fragments)

    rows = (
        make_edge_case_rows()[:-1]
        + [(100 + n, generate_contaminated_text()) for n in range(60)]
        + [(200 + n, common_prefix) for n in range(30)]
    )
    expected = Counter()
    for doc_id, text in set(rows):
        for item_id, item in items:
            tiles = reference_greedy_tiling(
                tokenize_words(item), tokenize_words(text), 4
            )
            coverage = sum(tile[2] for tile in tiles) / max(
                len(tokenize_words(item)), 1
            )
            expected[doc_id, item_id, coverage, tiles] += coverage >= 0.5
    matches = find_benchmark_matches(
        create_df(either_spark, rows),
        create_benchmark_df(either_spark, items + items[:2]),
    ).collect()
    assert (
        Counter((*row[:3], tuple(map(tuple, row.tiles))) for row in matches)
        == +expected
    )
    assert any(len(row.tiles) > 1 for row in matches)


def test_flags_reordered_item_at_end_of_long_text_but_not_short_quote(spark):
    words = generate_text("item", 40).split()
    reordered = ", and then ".join(
        " ".join(words[start : start + 5]) for start in reversed(range(0, 40, 5))
    )
    rows = [
        (1, f"{generate_text(1, 50_000)} {reordered}"),
        (2, " ".join(words[:10] * 4)),
        (3, None),
        (4, "-".join(words[:20])),
    ]
    docs_df = create_df(spark, rows)
    benchmark_df = create_benchmark_df(
        spark, [(8, " ".join(words)), (7, " ".join(words))]
    )
    expected = [
        (1, True, 2, 7, 1.0),
        (2, False, 0, None, None),
        (3, False, 0, None, None),
        (4, True, 2, 7, 0.5),
    ]
    assert collect_multiset(
        with_contamination(docs_df, benchmark_df).drop("text")
    ) == Counter(expected)
    assert collect_multiset(drop_contaminated(docs_df, benchmark_df)) == Counter(
        rows[1:3]
    )


def test_empty_benchmark_keeps_all_rows(spark):
    assert collect_multiset(
        drop_contaminated(
            create_df(spark, make_edge_case_rows()), create_benchmark_df(spark, [])
        )
    ) == Counter(make_edge_case_rows())


def test_document_containing_entire_benchmark_matches_each_item_at_its_offset(spark):
    items = [(n, generate_text(f"item {n}", 30)) for n in range(5000)]
    docs_df = create_df(spark, [(1, "\n".join(text for _, text in items))])
    matches = find_benchmark_matches(
        docs_df, create_benchmark_df(spark, items)
    ).collect()
    assert {row.item_id: row.tiles for row in matches} == {
        n: [(0, 30 * n, 30)] for n, _ in items
    }
