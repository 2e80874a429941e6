import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from hearthplan.llm import line_dedup
from hearthplan.llm.line_dedup import (
    drop_repeated_chunks,
    split_into_chunks,
    remove_repeated_chunks,
)
from tests.llm.corpora import (
    collect_multiset,
    create_df,
    generate_lines,
    make_edge_case_rows,
    generate_text,
    rank,
)
from tests.support import physical_plan

PASSAGE = generate_lines("passage", 40)


def make_shifted_copies():
    return [
        (
            100 + shift,
            "\n".join(
                generate_lines(shift, shift) + PASSAGE + generate_lines(-shift - 1, 3)
            ),
        )
        for shift in range(30)
    ]


def split_lines(text):
    return re.split(r"\n(?!\n)", text)


def find_long_repeat_lines(lines, occurrences):
    """Return the line indices in long repeated runs, extending each earlier match and updating ``occurrences``."""
    duplicate_indices = set()
    for start, line in enumerate(lines):
        prev_occurrences = occurrences.setdefault(line, [])
        for prev_lines, prev_start in prev_occurrences:
            run = []
            for current, previous in zip(lines[start:], prev_lines[prev_start:]):
                run += [current] * (current.rstrip("\r\n") == previous.rstrip("\r\n"))
                if current != previous:
                    break
            nonblank_indices = [
                start + i for i, current in enumerate(run) if current.strip()
            ]
            if len(nonblank_indices) > 1 and len(" ".join(run).split()) > 50:
                duplicate_indices.update(
                    range(nonblank_indices[0], nonblank_indices[-1] + 1)
                )
        prev_occurrences.append((lines, start))
    return duplicate_indices


def reference_line_dedup(docs):
    """Deduplicate the documents sequentially, tracking previously seen chunks and lines."""
    chunked_df = docs.select("*", F.xxhash64("text"), split_into_chunks("text"))
    rows = [(*row[:3], tuple(row[3] or ())) for row in chunked_df.collect()]
    seen_chunks = set()
    occurrences = {}
    expected = Counter()
    for row, n_copies in sorted(
        Counter(rows).items(), key=lambda entry: (rank(entry[0][0]), entry[0][2])
    ):
        doc_id, text, _, chunks = row
        lines = split_lines(text or "")
        removed_indices, start, n_affected = (
            find_long_repeat_lines(lines, occurrences),
            0,
            0,
        )
        for chunk in chunks:
            stop = next(
                stop
                for stop in range(start + 1, len(lines) + 1)
                if "\n".join(lines[start:stop]) == chunk
            )
            if chunk in seen_chunks and "\n" in chunk.strip(" \t\r\n"):
                removed_indices.update(range(start, stop))
            seen_chunks.add(chunk)
            start, n_affected = stop, n_affected + (
                not removed_indices.isdisjoint(range(start, stop))
            )
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        expected[
            doc_id,
            text and cleaned_text,
            n_affected,
            len(text or "") - len(cleaned_text),
        ] += n_copies
    return expected


def generate_passage(seed, *words_per_line):
    return [
        generate_text(f"{seed}/{words_per_line}/{i}", n)
        for i, n in enumerate(words_per_line)
    ]


def test_chunks_reconstruct_text_and_span_multiple_lines(spark):
    for text, chunks in (
        create_df(spark, make_edge_case_rows() + make_shifted_copies())
        .select("text", split_into_chunks("text"))
        .collect()
    ):
        assert (chunks and "\n".join(chunks)) == text
        assert (
            text is None or len(chunks) == 1 or all("\n" in chunk for chunk in chunks)
        )


def test_dedup_matches_sequential_reference(either_spark):
    internal_repeat_row = (99, "\n".join(generate_lines("inner", 20) * 2))
    docs = create_df(
        either_spark,
        [*make_edge_case_rows(), *make_shifted_copies(), internal_repeat_row],
    )
    assert collect_multiset(remove_repeated_chunks(docs)) == reference_line_dedup(docs)


def test_removes_duplicate_passage_at_any_offset_and_keeps_unique_lines(spark):
    originals = dict(make_shifted_copies())
    for row in remove_repeated_chunks(create_df(spark, originals.items())).collect():
        removed_lines = set(originals[row.doc_id].split("\n")) - set(
            row.text.split("\n")
        )
        assert removed_lines <= set(PASSAGE)
        assert len(removed_lines) >= 30 if row.doc_id > 100 else not removed_lines


@pytest.mark.parametrize("line_break", ["\n", "\n\n"])
def test_fully_removes_long_passage_with_few_lines_regardless_of_context(
    spark, line_break
):
    shapes = [
        (25, 26),
        (200, 1),
        (17, 17, 17),
        (60, 2, 2),
        (2, 2, 60, 2),
        (30, 1, 1, 1, 30),
        (9, 9, 9, 9, 9, 9),
    ]
    rows, expected = [], {}
    for shape in shapes:
        for i, (n_before, n_after) in enumerate(
            [(2, 2), (0, 0), (0, 1), (1, 0), (1, 1), (3, 4)]
        ):
            doc_id = len(rows)
            passage = generate_passage("shared", *shape)
            before = generate_lines(f"before {doc_id}", n_before)
            after = generate_lines(f"after {doc_id}", n_after)
            rows.append((doc_id, line_break.join(before + passage + after)))
            expected[doc_id] = before + passage * (i == 0) + after
    cleaned = remove_repeated_chunks(create_df(spark, rows)).collect()
    assert {
        row.doc_id: list(filter(None, row.text.split("\n"))) for row in cleaned
    } == expected


def test_keeps_run_unless_contiguous_repeat_exceeds_word_threshold(spark):
    line_a, line_b, line_c = generate_passage("pieced", 25, 25, 25)
    rows = [
        (1, f"{line_a}\n{line_b}"),
        (2, f"{line_b}\n{line_c}"),
        (3, f"{line_a}\n{line_b}\n{line_c}"),
    ]
    rows += [
        (n, f"{generate_text('lone', 80)}\n \n{generate_text(n, 5)}") for n in (4, 5)
    ]
    assert collect_multiset(drop_repeated_chunks(create_df(spark, rows))) == Counter(
        rows
    )
    assert collect_multiset(
        drop_repeated_chunks(create_df(spark, rows), over_words=1)
    ) == Counter(rows[:2] + rows[3:])


def test_handles_document_with_many_chunks(spark):
    cleaned = remove_repeated_chunks(
        create_df(spark, [(1, "x\ny\n" * 200_000)])
    ).first()
    assert cleaned.n_chunks_removed > 199_990 and len(cleaned.text) < 20


def test_keeps_single_repeated_line(spark):
    rows = [
        (n, "\n".join([*generate_lines(n, 4), "a common line", *generate_lines(-n, 4)]))
        for n in range(1, 9)
    ] + [(9, "x"), (10, "x")]
    assert collect_multiset(drop_repeated_chunks(create_df(spark, rows))) == Counter(
        rows
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    docs = create_df(spark, make_shifted_copies()[:5])
    with mock.patch.object(line_dedup, "_digest", lambda *cols: F.xxhash64(*cols) % 2):
        cleaned_df = remove_repeated_chunks(docs)
    assert collect_multiset(cleaned_df) == reference_line_dedup(docs)


def test_filter_drops_documents_emptied_by_dedup_but_keeps_empty_inputs(spark):
    rows = [(1, "\n".join(PASSAGE)), (2, "\n".join(PASSAGE)), (3, ""), (4, None)]
    deduped_df = drop_repeated_chunks(create_df(spark, rows))
    assert collect_multiset(deduped_df) == Counter([rows[0], *rows[2:]])
    assert "Python" not in physical_plan(deduped_df)
