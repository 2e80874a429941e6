"""Compact summaries of very large tables: sketches, cutoffs and a weighted sample."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.analysis.priorities import get_candidates
from hearthplan.functions.scoring import is_poor_label
from hearthplan.functions.text import tidied
from hearthplan.operators.ordered import (
    with_window_columns,
    group_sum,
    group_row_number,
    running_total,
)
from hearthplan.operators.quantiles import build_distribution, quantile, total_weight
from hearthplan.operators.skew import small_lookup_join
from hearthplan.policy import DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import (
    COMMUNE_CODE,
    COST,
    DEPARTMENT,
    DWELLING_COUNT,
    ID,
    LABEL,
    SCORE,
    STREET,
    TOTAL_COST,
)
from hearthplan.sources.scratch import materialize

# Limits the relative rank error of approximate quantiles to 1/10,000.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14
# Sampling hashes are counted in 2**10 range buckets to find each stratum's cutoff.
_SAMPLE_BUCKET_BITS = 10


def score_quantiles(
    scored: DataFrame, percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate score percentiles per department in a single pass, using mergeable sketches."""
    fractions = [percent / 100 for percent in percents]
    percentiles = scored.groupBy(DEPARTMENT).agg(
        F.count("*").alias(DWELLING_COUNT),
        F.percentile_approx(SCORE, fractions, _QUANTILE_ACCURACY).alias("scores"),
    )
    return percentiles.select(
        "*", F.posexplode(F.lit(list(percents))).alias("place", "pct")
    ).selectExpr(DEPARTMENT, "pct", DWELLING_COUNT, "scores[place] AS approx_score")


def approx_distinct_counts(portal: DataFrame) -> DataFrame:
    """Count rows and estimate distinct certificates and street addresses, per department and overall."""
    has_address = F.col(COMMUNE_CODE).isNotNull() & F.col(STREET).isNotNull()
    sketch_keys = {
        "approx_certificates": F.when(F.col(ID).isNotNull(), F.xxhash64(ID)),
        "approx_addresses": F.when(
            has_address, F.xxhash64(COMMUNE_CODE, tidied(STREET))
        ),
    }
    sketches = portal.groupBy(DEPARTMENT).agg(
        F.count("*").alias("n_rows"),
        *[
            F.hll_sketch_agg(key, _SKETCH_BITS).alias(name)
            for name, key in sketch_keys.items()
        ],
    )
    overall = sketches.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *[F.hll_union_agg(name).alias(name) for name in sketch_keys],
    )
    rollup = sketches.withColumn("all_departments", F.lit(False)).unionByName(
        overall.withColumn("all_departments", F.lit(True)), allowMissingColumns=True
    )
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in sketch_keys]
    return rollup.select("all_departments", DEPARTMENT, "n_rows", *estimates)


def top_addresses(portal: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` street addresses with the most F and G rows.

    Counts are partially aggregated before the shuffle and each task emits only its local
    top N, so exact counts are cheap enough to compute.
    """
    poor_label_rows = portal.filter(is_poor_label()).dropna(
        subset=[COMMUNE_CODE, STREET]
    )
    top = (
        poor_label_rows.groupBy(COMMUNE_CODE, tidied(STREET).alias("street_address"))
        .agg((-F.count("*")).alias("negated"))
        .select(F.struct("negated", COMMUNE_CODE, "street_address").alias("address"))
        .orderBy("address")
        .limit(top_n)
    )
    return top.select(
        F.posexplode(F.sort_array(F.collect_list("address"))).alias("place", "address")
    ).select(
        (F.col("place") + 1).alias("pick_no"),
        f"address.{COMMUNE_CODE}",
        "address.street_address",
        (-F.col("address.negated")).alias("approx_count"),
        poor_label_rows.agg(F.count("*")).scalar().alias("total_rows"),
    )


def budget_cutoffs(
    certificates: DataFrame,
    percents: Sequence[int] = (5, 10, 25, 50),
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the cutoff score for each percentage of a department's renovation budget, funding highest scores first."""

    def build_cutoff(percent: int) -> Column:
        return F.struct(
            F.lit(percent).alias("budget_pct"),
            (0 - quantile(percent)).alias("cutoff_score"),
        )

    candidates = get_candidates(certificates, assumptions).withColumn(
        "negated", -F.col(SCORE)
    )
    return (
        build_distribution(candidates, [DEPARTMENT], "negated", weight=COST)
        .agg(
            total_weight().alias(TOTAL_COST),
            F.array(*map(build_cutoff, percents)).alias("cutoffs"),
        )
        .select("*", F.inline("cutoffs"))
        .select(DEPARTMENT, "budget_pct", TOTAL_COST, "cutoff_score")
    )


def draw_audit_sample(
    certificates: DataFrame, rate: float = 0.01, seed: int = 0
) -> DataFrame:
    """Sample candidates at ``rate``, stratified by department and label, and add sample weights.

    Each stratum's sample size is rounded up. Candidates with the lowest hashes of the seed and id
    are selected, so the sample is independent of row order. Hashes are first counted by range
    bucket, and only buckets containing selected rows are sorted.
    """
    stratum_keys = [DEPARTMENT, LABEL]
    fraction = Fraction(str(rate))
    if not 0 < fraction <= 1:
        raise ValueError(f"The sampling rate must be above 0 and at most 1, not {rate}")
    sample_hash = F.xxhash64(F.lit(seed), ID)
    hashed = get_candidates(certificates).select(
        *stratum_keys,
        ID,
        sample_hash.alias("ticket"),
        F.shiftright(sample_hash, 64 - _SAMPLE_BUCKET_BITS).alias("range"),
    )
    bucket_counts = materialize(hashed.groupBy(*stratum_keys, "range").count())
    quotas = (
        with_window_columns(
            bucket_counts,
            stratum_keys,
            ["range"],
            so_far=running_total("count"),
            stratum_size=group_sum("count"),
        )
        .withColumn(
            "draws",
            F.expr(
                f"(stratum_size * {fraction.numerator}BD - 1) div {fraction.denominator} + 1"
            ),
        )
        .filter("so_far >= draws")
        .groupBy(*stratum_keys, "stratum_size", "draws")
        .agg(F.min("range").alias("last_range"))
    )
    pruned = materialize(
        small_lookup_join(hashed, quotas, stratum_keys, nulls_match=True).filter(
            "range <= last_range"
        )
    )
    return (
        with_window_columns(
            pruned, stratum_keys, ["ticket", ID], draw_no=group_row_number()
        )
        .filter("draw_no <= draws")
        .selectExpr(
            *stratum_keys,
            "draw_no",
            ID,
            "stratum_size",
            "stratum_size / draws AS sample_weight",
        )
    )
