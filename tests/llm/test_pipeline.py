from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hearthplan.sources.scratch import materialize
from tests.llm.corpora import (
    collect_multiset,
    create_benchmark_df,
    create_df,
    create_labels_df,
    generate_lines,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text("item", 30)
PASSAGE = "\n".join(generate_lines("passage", 30))


def write_corpus(spark, data_dir, rows, labels):
    columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("made up"),
        "n_chars": F.length("text").cast("long"),
    }
    docs = with_conflicting_columns(create_df(spark, rows).withColumns(columns))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_labels_df(spark, labels, "toxic").write.parquet(f"{data_dir}/labels.parquet")
    create_benchmark_df(spark, [(1, ITEM), (None, None)] if rows else []).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def run_stages(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(data_dir))))
    assert all(stage_df.dtypes == docs.dtypes for stage_df in results[:-1])
    return results


def losses(results):
    id_counts = [
        Counter(row.doc_id for row in stage_df.select("doc_id").collect())
        for stage_df in results[:-1]
    ]
    return [before - after for before, after in zip(id_counts, id_counts[1:])]


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # "grobnik zurfle" is a synthetic toxic phrase.
    rows = [
        (n, generate_text(n, 20) + " grobnik zurfle" * (n % 5 == 0)) for n in range(300)
    ]
    long_line = generate_text("long", 3000)
    rows += [
        (300, PASSAGE),
        (301, PASSAGE),
        (302, f"{generate_text('own', 40)}\n{PASSAGE}"),
        (303, long_line),
    ]
    rows += [(304, f"{long_line} more"), (305, f"{generate_text('host', 60)} {ITEM}")]
    docs = write_corpus(
        spark, tmp_path, rows, [(n, int(n % 5 == 0)) for n in range(250)]
    )
    results = run_stages(spark, docs, tmp_path)
    assert list(map(sorted, losses(results))) == [
        list(range(0, 300, 5)),
        [301],
        [304],
        [305],
    ]
    deduped_row = results[-2].filter("doc_id = 302").first()
    assert (
        deduped_row.n_chars
        == len(deduped_row.text)
        < len(dict(rows)[302]) - len(PASSAGE) / 2
    )
    assert collect_multiset(
        results[-1].filter("piece = 0"), "doc_id"
    ) == collect_multiset(results[-2], "doc_id")


def test_all_stages_handle_edge_case_rows(strained, tmp_path):
    results = run_stages(
        strained,
        write_corpus(strained, tmp_path, make_edge_case_rows(), [(None, None)]),
        tmp_path,
    )
    toxic, emptied, near_duplicates, contaminated = losses(results)
    assert not toxic and not contaminated and emptied == {5: 1, None: 1}
    assert near_duplicates == {2: 1, 3: 1, None: 1, 4: 1, 2**63 - 2: 1}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_pipeline_handles_empty_corpus_and_null_text(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows, [])
    assert collect_multiset(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length"
    ) == Counter([(1, 1)] * len(rows))
