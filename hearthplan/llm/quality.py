"""Score document quality from text and site-level priors using hierarchical empirical Bayes.

A classifier produces a log likelihood ratio (the evidence) for each text. This is combined with a prior:
the fraction of good documents under the same path, shrunk towards the host mean, which is in turn shrunk
towards the corpus mean. Shrinkage at each level is estimated from the between-path and between-host
variances by the method of moments (Jewell, 1975). All site statistics are computed as grouped sums.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.llm.corpus import known_labels, settle, text_or_empty
from hearthplan.llm.text_classifier import fit_classifier, extract_text_features
from hearthplan.operators.skew import lookup_join

# Clip site priors so that strong text evidence can always override them.
_MAX_PRIOR = 0.999
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class VarianceComponents:
    """The corpus-wide fraction of good documents and its variance at each level of the hierarchy."""

    mean: float
    within_paths: float
    between_paths: float
    between_hosts: float


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercased host, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def extract_path_section(url: Column | str) -> Column:
    """Return the first directory in the URL path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Return (doc_id, text_score, host_prior, path_prior, score, keep) for each row of ``docs``.

    ``labels`` (doc_id, quality) provides 0/1 labels for a subset of documents. The classifier is trained
    on at most ``max_training_rows`` of them, sampled by hash, while site statistics cover all documents.
    Each document contributes its label, or its ``text_score`` if unlabeled, and is excluded from its own
    priors. ``keep`` is true when ``score >= threshold``. Null or blank text scores 0. A null host or path
    is treated as a regular group, and duplicate rows are each counted. Without labels, all non-blank text
    scores 0.5.
    """
    site_keys = [F.xxhash64(F.array(col.cast("string"))) for col in (host, path)]
    features_df = docs.select(
        "doc_id", *site_keys, extract_text_features(text_or_empty())
    ).toDF("doc_id", "host", "path", "features")
    df = settle(
        lookup_join(
            settle(features_df), known_labels(labels, "quality"), ["doc_id"], "left"
        )
    )
    classifier = fit_classifier(df, max_training_rows)
    df = df.withColumn("evidence", classifier.evidence("features")).drop("features")
    df = df.withColumn(
        "text_score", _sigmoid(F.col("evidence") + classifier.base_log_odds)
    )
    # Blank pages usually mean a failed extraction rather than a bad site, so treat them as neutral in site statistics.
    log_odds = F.coalesce("evidence", F.lit(0.0)) + classifier.base_log_odds
    df = settle(df.withColumn("good", F.coalesce("label", _sigmoid(log_odds))))

    agg_exprs = [
        F.count("*").alias("n"),
        F.sum("good").alias("total"),
        F.sum(F.col("good") ** 2).alias("squares"),
    ]
    path_stats = settle(df.groupBy("host", "path").agg(*agg_exprs))
    components, host_stats = _estimate_variance_components(path_stats)
    site_stats = lookup_join(path_stats, host_stats, ["host"])
    host_prior, path_prior = _leave_one_out_priors(components)
    clipped_prior = F.least(
        F.greatest("path_prior", F.lit(1 - _MAX_PRIOR)), F.lit(_MAX_PRIOR)
    )
    return (
        lookup_join(df, site_stats, ["host", "path"])
        .withColumns({"host_prior": host_prior, "path_prior": path_prior})
        .withColumn(
            "score",
            _sigmoid(F.col("evidence") + F.log(clipped_prior / (1 - clipped_prior))),
        )
        .select("doc_id", "text_score", "host_prior", "path_prior", "score")
        .withColumn("keep", F.col("score") >= threshold)
    )


def _sigmoid(log_odds: Column) -> Column:
    return F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))


def _estimate_variance_components(
    path_stats: DataFrame,
) -> tuple[VarianceComponents, DataFrame]:
    """Return the variance components and, per host, the total ``weight`` and ``weighted`` sum of its path means."""
    n, total = F.col("n"), F.col("total")
    host_anova = path_stats.groupBy("host").agg(
        F.sum(F.col("squares") - total**2 / n).alias("squares_within"),
        F.sum(n - 1).alias("freedom_within"),
        (F.sum(total**2 / n) - F.sum(total) ** 2 / F.sum(n)).alias("squares_between"),
        (F.count("*") - 1).alias("freedom_between"),
        (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("scale"),
    )
    sums = (
        host_anova.agg(*[F.sum(name).alias(name) for name in host_anova.columns[1:]])
        .fillna(0)
        .first()
    )
    within_paths = (
        max(sums.squares_within / sums.freedom_within, _MIN_VARIANCE)
        if sums.freedom_within
        else 0.25
    )
    between_paths = _excess_variance(
        sums.squares_between, within_paths * sums.freedom_between, sums.scale
    )

    # Combine each host's path means using inverse-variance weighting.
    row_weight = 1 / (within_paths + n * between_paths)
    host_stats = path_stats.groupBy("host").agg(
        F.sum(n * row_weight).alias("weight"),
        F.sum(total * row_weight).alias("weighted"),
    )
    host_stats = settle(host_stats)
    weight = F.col("weight")
    weighted_sum = F.col("weighted")
    mean, sum_squares, dof, scale = host_stats.agg(
        F.sum(weighted_sum) / F.sum(weight),
        F.sum(weighted_sum**2 / weight) - F.sum(weighted_sum) ** 2 / F.sum(weight),
        F.count("*") - 1,
        F.sum(weight) - F.sum(weight**2) / F.sum(weight),
    ).first()
    between_hosts = _excess_variance(sum_squares, dof, scale) if dof > 0 else 0.0
    return (
        VarianceComponents(mean or 0.0, within_paths, between_paths, between_hosts),
        host_stats,
    )


def _excess_variance(observed: float, expected: float, scale: float) -> float:
    """Estimate a variance component from the sum of squares in excess of that expected from sampling noise."""
    return max(observed - expected, 0.0) / scale if scale > 1e-9 else 0.0


def _leave_one_out_priors(components: VarianceComponents) -> tuple[Column, Column]:
    """Return the posterior fraction of good documents for a row's host and path, excluding the row itself."""
    n, total = F.col("n"), F.col("total")
    loo_count = n - 1
    loo_total = total - F.col("good")
    variance, loo_variance = (
        components.within_paths + count * components.between_paths
        for count in (n, loo_count)
    )
    weight = F.col("weight") - n / variance + loo_count / loo_variance
    weighted_sum = F.col("weighted") - total / variance + loo_total / loo_variance
    host_prior = (components.mean + components.between_hosts * weighted_sum) / (
        1 + components.between_hosts * weight
    )
    return (
        host_prior,
        (components.within_paths * host_prior + components.between_paths * loo_total)
        / loo_variance,
    )
