"""Contract tests for how every document operator handles empty tables and unrelated input columns."""

import pytest
from pyspark.sql import functions as F

from hearthplan.llm.decontamination import with_contamination
from hearthplan.llm.licenses import scan_licenses
from hearthplan.llm.line_dedup import remove_repeated_chunks
from hearthplan.llm.packing import pack_documents
from hearthplan.llm.quality import score_quality
from hearthplan.llm.queries import default_tokenizer_file
from hearthplan.llm.simhash import near_duplicate_groups
from hearthplan.llm.substring_dedup import remove_repeated_substrings
from hearthplan.llm.toxicity import train_toxicity, with_toxicity
from hearthplan.llm.winnowing import with_fingerprints
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def make_labels(docs):
    return docs.withColumns({"toxic": F.lit(0), "quality": F.col("doc_id") % 2})


def make_benchmark(docs):
    return docs.filter("length(text) < 1000").withColumn("item_id", F.col("doc_id"))


COLUMN_PRESERVING_OPERATORS = {
    "toxicity": lambda docs: with_toxicity(
        docs, train_toxicity(docs, make_labels(docs))
    ),
    "winnowing": with_fingerprints,
    "line_dedup": remove_repeated_chunks,
    "licenses": scan_licenses,
    "decontamination": lambda docs: with_contamination(docs, make_benchmark(docs)),
    "substring_dedup": remove_repeated_substrings,
}
OPERATORS = COLUMN_PRESERVING_OPERATORS | {
    "simhash": near_duplicate_groups,
    "quality": lambda docs: score_quality(
        docs, make_labels(docs), F.lit("a"), F.lit("b")
    ).select("doc_id", "keep"),
    "packing": lambda docs: pack_documents(docs, default_tokenizer_file()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    assert OPERATORS[name](create_df(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_null_rows(spark, name):
    assert len(OPERATORS[name](create_df(spark, [(None, None)] * 3)).collect()) == 3


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_column_names_do_not_affect_results(spark, name):
    docs = create_df(spark, make_edge_case_rows())
    baseline = OPERATORS[name](docs).toArrow()
    actual = OPERATORS[name](with_conflicting_columns(docs)).toArrow()
    assert sorted(
        map(repr, actual.select(baseline.column_names).to_pylist())
    ) == sorted(map(repr, baseline.to_pylist()))
    passthrough = actual.drop_columns(baseline.column_names).to_pydict()
    assert set(passthrough) == (
        set(CONFLICTING_COLUMNS) - set(baseline.column_names)
        if name in COLUMN_PRESERVING_OPERATORS
        else set()
    )
    assert all(set(values) == {"mine"} for values in passthrough.values())
