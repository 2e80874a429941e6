import math
import os
import zlib
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthplan.llm import tokenizing
from hearthplan.llm.blocks import Ragged
from hearthplan.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from hearthplan.llm.queries import best_fit_packing, default_tokenizer_file
from tests.llm.corpora import (
    collect_multiset,
    create_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import physical_plan

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "the",
    "'s",
    "'",
    "é",
    " ",
    "　",
    "\x1f",
    "1",
    ".",
    ",",
    "<",
    "🙂",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


def reference_best_fit(lengths, capacity, max_open_bins):
    free_space, open_ids, placements = [], set(), []
    for length in lengths:
        candidates = [
            (free_space[bin_id], bin_id)
            for bin_id in open_ids
            if free_space[bin_id] >= length
        ]
        if not candidates:
            if len(open_ids) == max_open_bins and length < capacity:
                open_ids.remove(
                    min((free_space[bin_id], bin_id) for bin_id in open_ids)[1]
                )
            candidates = [(capacity, len(free_space))]
            free_space.append(capacity)
        bin_id = min(candidates)[1]
        placements.append((bin_id, capacity - free_space[bin_id]))
        free_space[bin_id] -= length
        open_ids = {open_id for open_id in open_ids | {bin_id} if free_space[open_id]}
    return placements


@given(st.lists(st.integers(1, 12), max_size=80), st.integers(1, 5))
@settings(deadline=None, database=None, max_examples=300)
def test_bitset_placement_matches_linear_search(lengths, max_open_bins):
    packer = BestFitPacker(12, max_open_bins)
    assert list(map(packer.place, lengths)) == reference_best_fit(
        lengths, 12, max_open_bins
    )
    assert packer.n_open <= max_open_bins


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_caching_and_eviction_preserve_token_ids(name):
    path = os.path.join(os.path.dirname(default_tokenizer_file()), name)
    encoder = tokenizing.CachingEncoder(path)
    reference_tokenizer = Tokenizer.from_file(path)

    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
            max_size=5,
        )
    )
    @settings(deadline=None, database=None, max_examples=400)
    def assert_same_encoding(texts):
        ids = encoder.encode(Ragged.of_bytes(pa.array(texts, pa.string())))
        actual = [
            ids.values[start:end].tolist()
            for start, end in zip(ids.offsets, ids.offsets[1:])
        ]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    with mock.patch.object(tokenizing, "_REMEMBERED_WORDS", 50):
        assert_same_encoding()


def reference_split_documents(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("options", [{}, {"open_bins": 2, "lookahead_tokens": 0}])
def test_tokens_are_packed_exactly_once_and_round_trip(
    either_spark, tokenizer, options
):
    rows = (
        make_edge_case_rows()
        + [(100 + n, generate_text(n, n)) for n in range(40)]
        + [(200 + n, " a" * n) for n in (62, 63, 64, 127)]
    )
    pieces_df = pack_documents(
        create_df(either_spark, rows), default_tokenizer_file(), capacity=64, **options
    )
    assert collect_multiset(
        pieces_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(reference_split_documents(rows, tokenizer, 64))
    assert max(sequence_lengths(pieces_df.collect())) == 64
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    for piece in pieces_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_query_packs_within_one_percent_of_optimal_without_shuffle(
    spark, folders, tokenizer
):
    rows = (
        spark.read.parquet(f"{folders['supplied']}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    pieces_df = best_fit_packing(spark, folders["supplied"])
    expected = Counter(
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_split_documents(rows, tokenizer, 2048)
    )
    assert (
        collect_multiset(pieces_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    lengths = sequence_lengths(pieces_df.collect())
    assert max(lengths) == 2048 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 2048
    )
    assert "Exchange" not in physical_plan(pieces_df)
