import os
import random
import zlib

import numpy as np
import pytest

from hearthplan.llm import queries
from hearthplan.llm.blocks import Ragged, lengths_to_offsets
from hearthplan.llm.recurrent import forward, init_weights
from hearthplan.llm.toxicity import drop_toxic, train_toxicity, with_toxicity
from hearthplan.llm.toxicity_model import Windows
from tests.llm.corpora import (
    collect_multiset,
    create_df,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import physical_plan

# Synthetic toxic words.
INSULTS = ["grobnik", "grobnika", "grobniku", "zurfle", "zurflet"]


def insert_insults(text, rng):
    words = text.split()
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(shared_spark):
    rng = random.Random(1)
    texts = [generate_text(n, rng.randint(5, 80)) for n in range(400)]
    rows = [
        (n, insert_insults(text, rng) if n % 5 == 0 else text)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (999, 1),
        (400, 0),
        (2, 0),
    ]
    docs = create_df(shared_spark, [*rows, *rows[:9], (400, None), (None, "x")])
    return train_toxicity(
        docs,
        create_labels_df(shared_spark, labels, "toxic"),
        window_words=24,
        stride_words=16,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = forward(weights, inputs, mask)[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (0.01, -0.02, 0.01):
                values[index] += step
                losses.append(forward(weights, inputs, mask)[0] @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 0.02, abs=2e-4
            )


def test_windows_overlap_and_cover_every_word():
    lengths = np.array([0, 1, 7, 8, 9, 13, 14, 100, 0])
    tokens = Ragged(np.arange(lengths.sum()), lengths_to_offsets(lengths))
    windows = Windows.of(tokens, width=8, stride=5)
    for doc_index in np.flatnonzero(lengths):
        doc_windows = [
            set(words)
            for words in windows.padded(
                np.arange(*windows.offsets[doc_index : doc_index + 2])
            ).T
        ]
        assert set().union(*doc_windows) == set(
            range(*tokens.offsets[doc_index : doc_index + 2])
        )
        assert all(
            window & next_window
            for window, next_window in zip(doc_windows, doc_windows[1:])
        )


def test_detects_insults_anywhere_in_long_text_and_with_unseen_spellings(
    either_spark, model
):
    filler = generate_text("filler", 20_000)
    toxic = [
        f"grobnik zurfle {filler}",
        f"{filler} GROBNIK, zurfle! {filler}",
        f"{filler} zurfle grobnik",
    ]
    toxic.append(f"{generate_text(1, 9)} grobnikos ka zurfleka {generate_text(2, 9)}")
    clean = [
        filler,
        generate_text("short", 3),
        generate_text("usual", 60),
        "",
        None,
        "?!",
    ]
    filtered_df = drop_toxic(create_df(either_spark, enumerate(toxic + clean)), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(toxic), len(toxic + clean))
    )
    assert "Exchange" not in physical_plan(filtered_df)


def test_edge_case_rows_get_valid_probabilities_and_blank_texts_score_zero(
    spark, model
):
    scored = with_toxicity(create_df(spark, make_edge_case_rows()), model).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.toxicity <= 1 for row in scored
    )
    assert {row.toxicity for row in scored if not (row.text or "").strip()} == {0}


@pytest.mark.parametrize("labels", [[], [(4, 0), (5, 0)], [(1, 1), (2, 0)], [(4, 1)]])
def test_keeps_all_rows_when_training_data_lacks_a_class(spark, labels):
    docs = create_df(spark, make_edge_case_rows())
    assert collect_multiset(
        drop_toxic(docs, train_toxicity(docs, create_labels_df(spark, labels, "toxic")))
    ) == collect_multiset(docs)


def test_held_out_precision_and_recall_meet_threshold(spark, folders):
    data_dir = os.path.join(os.path.dirname(folders["supplied"]), "sf0.1")
    rows = (
        queries.toxicity(spark, data_dir)
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    true_positives = sum(row.predicted & row.toxic for row in held_out_rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in held_out_rows)
    assert true_positives >= 0.85 * sum(row.predicted for row in held_out_rows)
