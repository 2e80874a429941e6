"""Rank individual dwellings by priority score."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.analysis.priorities import get_candidates
from hearthplan.functions.scoring import priority_score
from hearthplan.operators.ordered import (
    with_window_columns,
    top_n_per_group,
    group_sum,
    running_total,
)
from hearthplan.operators.skew import join_groups, small_lookup_join
from hearthplan.policy import DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import COMMUNE, CONSUMPTION, COST, DEPARTMENT, ID, LABEL, SCORE
from hearthplan.sources.scratch import materialize


def rank_dwellings(scored: DataFrame) -> DataFrame:
    """Return each dwelling's overall rank, department rank and the share of dwellings with a lower score.

    Ranks are computed from the counts per score and joined back, which avoids sorting the dwellings.
    """
    counts = scored.groupBy(DEPARTMENT, SCORE).count()
    score_histograms = counts.groupingSets(
        [[DEPARTMENT, SCORE], [SCORE]], DEPARTMENT, SCORE
    ).agg((F.grouping(DEPARTMENT) == 1).alias("overall"), F.sum("count").alias("tied"))
    score_ranks = with_window_columns(
        materialize(score_histograms),
        ["overall", DEPARTMENT],
        [F.desc(SCORE)],
        at_or_above=running_total("tied"),
        everyone=group_sum("tied"),
    ).withColumn("rank", F.expr("at_or_above - tied + 1"))
    overall_ranks = score_ranks.filter("overall").selectExpr(
        SCORE,
        "rank AS overall_rank",
        "(everyone - at_or_above) / everyone AS share_below",
    )
    department_ranks = score_ranks.filter("NOT overall").selectExpr(
        DEPARTMENT, SCORE, "rank AS department_rank"
    )
    ranked = small_lookup_join(
        scored,
        join_groups(department_ranks, overall_ranks, [SCORE]),
        [DEPARTMENT, SCORE],
        nulls_match=True,
    )
    return ranked.select(
        ID, DEPARTMENT, SCORE, "overall_rank", "department_rank", "share_below"
    )


def build_shortlists(
    certificates: DataFrame,
    top_n: int = 10,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the ``top_n`` highest-scoring candidates per municipality.

    Municipalities with the same name in different departments are ranked separately.
    """
    candidates = get_candidates(certificates, assumptions)
    top_candidates = top_n_per_group(
        candidates, [DEPARTMENT, COMMUNE], [F.desc(SCORE), ID], top_n, "pick_no"
    )
    return top_candidates.select(
        DEPARTMENT, COMMUNE, F.col("pick_no").cast("int"), ID, SCORE, COST
    )


def count_bonus_inversions(
    certificates: DataFrame,
    bonuses_pct: Sequence[int] = (100, 150, 200),
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Count the (F, G) dwelling pairs in which F outranks G, by urgency bonus and department.

    Avoids a pairwise join by multiplying the G count at each score by the count of higher-scoring F dwellings.
    """
    scenarios = [
        F.struct(
            F.lit(pct).alias("bonus_pct"),
            priority_score(replace(assumptions, bonus_g=pct / 100)),
        )
        for pct in sorted(set(bonuses_pct))
    ]
    keys = ["bonus_pct", DEPARTMENT]
    score_counts = (
        get_candidates(certificates)
        .groupBy(DEPARTMENT, LABEL, CONSUMPTION)
        .count()
        .select(DEPARTMENT, LABEL, "count", F.inline(F.array(*scenarios)))
        .groupBy(*keys, SCORE)
        .agg(
            F.expr(f"sum(if({LABEL} = 'F', count, 0)) AS f"),
            F.expr(f"sum(if({LABEL} = 'G', count, 0)) AS g"),
        )
    )
    return (
        with_window_columns(
            materialize(score_counts),
            keys,
            [F.desc(SCORE)],
            f_so_far=running_total("f"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("f").alias("n_f"),
            F.sum("g").alias("n_g"),
            F.expr("sum(g * (f_so_far - f)) AS inverted_pairs"),
            F.expr("sum(if(f_so_far > f, g, 0)) AS g_outranked"),
        )
    )
