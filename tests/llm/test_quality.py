import random
import zlib
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthplan.llm.quality import extract_host, score_quality, extract_path_section
from hearthplan.llm.queries import quality_classifier
from tests.llm.corpora import create_df, create_labels_df, make_edge_case_rows

PAGE_SCHEMA = [("doc_id", pa.int64()), ("text", pa.string()), ("url", pa.string())]


def score_pages_by_url(spark, pages):
    """Score (url, label) pages using identical text, so that only site features distinguish them."""
    docs = create_df(
        spark,
        [(n, "the same words", url) for n, (url, _) in enumerate(pages)],
        PAGE_SCHEMA,
    )
    labels = create_labels_df(
        spark, [(n, label) for n, (_, label) in enumerate(pages)], "quality"
    )
    scored_df = score_quality(
        docs, labels, extract_host("url"), extract_path_section("url")
    )
    return {pages[row.doc_id][0]: row for row in scored_df.collect()}


def test_site_weight_increases_with_label_count(either_spark):
    sites = {
        "good/a": [1] * 60,
        "good/b": [1] * 60,
        "good/ads": [0] * 30,
        "bad/a": [0] * 60,
    }
    sites |= {"bad/b": [0] * 50 + [1] * 5}
    sites |= {
        "fine/a": [1] * 40,
        "fine/b": [1] * 30 + [0] * 5,
        "poor/a": [0] * 40,
        "poor/b": [0] * 40,
        "tiny/a": [0],
    }
    pages = [
        (f"http://{site}/known", label)
        for site, labels in sites.items()
        for label in labels
    ]
    eval_sites = [
        "bad/a",
        "bad/new",
        "unheard/a",
        "fine/new",
        "good/a",
        "good/ads",
        "tiny/a",
    ]
    scored = score_pages_by_url(
        either_spark, pages + [(f"http://{site}/asked", None) for site in eval_sites]
    )
    score = {site: scored[f"http://{site}/asked"].score for site in eval_sites}
    assert (
        score["bad/a"]
        < score["bad/new"]
        < score["unheard/a"]
        < score["fine/new"]
        < score["good/a"]
    )
    assert score["bad/a"] < score["tiny/a"] < score["unheard/a"]
    assert score["good/ads"] < 0.5 < score["good/a"]


def test_shrinkage_has_lower_mse_than_raw_or_pooled_rates(spark):
    rng, true_rates, labels = random.Random(1), {}, {}
    for host in range(150):
        host_rate = rng.betavariate(3, 2)
        for path in range(4):
            site = f"https://h{host}.example.org/p{path}/"
            true_rates[site] = rng.betavariate(15 * host_rate, 15 * (1 - host_rate))
            labels[site] = [
                int(rng.random() < true_rates[site])
                for _ in range(rng.choice([1, 3, 12]))
            ]
    pages = [(f"{site}known", label) for site in labels for label in labels[site]] + [
        (site, None) for site in labels
    ]
    scored = score_pages_by_url(spark, pages)
    pooled_rate = mean(true_rates.values())

    def compute_mse(estimator):
        return mean((estimator(site) - true_rates[site]) ** 2 for site in true_rates)

    best_baseline_mse = min(
        compute_mse(lambda site: mean(labels[site])), compute_mse(lambda _: pooled_rate)
    )
    assert compute_mse(lambda site: scored[site].path_prior) < 0.6 * best_baseline_mse


def test_document_prior_excludes_its_own_label(spark):
    pages = [
        (f"http://{host}/a/", label)
        for host, label in [("good", 1), ("bad", 0)] * 20 + [("x", 0), ("y", 1)]
    ]
    scored = score_pages_by_url(spark, pages)
    assert scored["http://x/a/"].path_prior == pytest.approx(
        scored["http://y/a/"].path_prior
    )


def test_extracts_host_and_path_section_or_returns_null(spark):
    urls = create_df(
        spark,
        enumerate(
            [
                "https://Me@Example.ORG:80/en/a/b?x=/y/",
                "http://a.org/top",
                "no url",
                None,
            ]
        ),
    )
    parts = urls.select(extract_host("text"), extract_path_section("text")).collect()
    assert list(map(tuple, parts)) == [
        ("example.org", "en"),
        ("a.org", ""),
        (None, None),
        (None, None),
    ]


def test_without_labels_blank_texts_score_zero_and_others_one_half(spark):
    docs = create_df(spark, make_edge_case_rows())
    labels = create_labels_df(spark, [(None, 1), (4, None)], "quality")
    scored_df = score_quality(docs, labels, F.lit(None), F.col("doc_id") % 2)
    expected = sorted(
        0.5 if (text or "").strip() else 0 for _, text in make_edge_case_rows()
    )
    assert sorted(row.score for row in scored_df.collect()) == pytest.approx(expected)


def test_held_out_accuracy_meets_threshold(spark, folders):
    labels = spark.read.parquet(f"{folders['supplied']}/labels.parquet")
    rows = (
        quality_classifier(spark, folders["supplied"]).join(labels, "doc_id").collect()
    )
    assert (
        mean(
            row.keep == row.quality
            for row in rows
            if zlib.crc32(str(row.doc_id).encode()) % 4 == 2
        )
        >= 0.95
    )
