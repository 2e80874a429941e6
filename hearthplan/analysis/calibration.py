"""Recalibrate budgets and priorities using actual invoices and rents instead of the assumed rates."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.analysis.priorities import get_candidates, scored, with_metrics
from hearthplan.functions.dates import is_lease_active
from hearthplan.functions.numbers import total
from hearthplan.functions.scoring import FROM_COLUMNS
from hearthplan.operators.ordered import first_row_per_group
from hearthplan.operators.quantiles import build_distribution, median, total_weight
from hearthplan.operators.skew import join_groups, small_lookup_join
from hearthplan.policy import PLANNING_DATE, DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import (
    AREA,
    BUILDING_TYPE,
    COST,
    DWELLING_COUNT,
    ID,
    LABEL,
    POSTCODE,
    RENT,
    SCORE,
)

_RATE_GROUP_KEYS = [LABEL, BUILDING_TYPE]


def median_invoiced_rates(renovations: DataFrame) -> DataFrame:
    """Return the valid invoice count and median cost per square metre by pre-renovation label and building type."""
    invoices = (
        renovations.filter("surface > 0 AND invoiced_eur > 0")
        .selectExpr(
            "work_id",
            f"etiquette_avant AS {LABEL}",
            BUILDING_TYPE,
            "invoiced_eur / surface AS rate",
        )
        .distinct()
    )
    rate_distribution = build_distribution(invoices, _RATE_GROUP_KEYS, "rate")
    return rate_distribution.agg(
        total_weight().alias("n_works"), median().alias("median_rate")
    )


def rent_rates_by_postcode(
    leases: DataFrame, dwellings: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the lease count and monthly rent per square metre by postcode.

    Uses each dwelling's latest lease that is active on ``as_of_date`` and has a positive rent.
    """
    active_leases = leases.filter(is_lease_active(as_of_date)).filter(
        "monthly_rent > 0"
    )
    return (
        first_row_per_group(
            active_leases, ["dwelling_id"], [F.desc("start_date"), F.desc("lease_id")]
        )
        .join(dwellings.filter("surface > 0"), "dwelling_id")
        .groupBy(F.col("code_postal").alias(POSTCODE))
        .agg(
            F.count("*").alias("n_leases"),
            (F.sum("monthly_rent") / F.sum("surface")).alias("local_rent"),
        )
    )


def recalibrate_budget(
    renovations: DataFrame,
    certificates: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compare the renovation budget at the assumed and median invoiced rates, by label and building type."""
    candidate_totals = (
        get_candidates(certificates, assumptions)
        .groupBy(*_RATE_GROUP_KEYS)
        .agg(
            F.count("*").alias(DWELLING_COUNT),
            total(AREA).alias(AREA),
            total(COST).alias("budget_assumed"),
        )
    )
    return join_groups(
        candidate_totals, median_invoiced_rates(renovations), _RATE_GROUP_KEYS, "left"
    ).selectExpr(
        *_RATE_GROUP_KEYS,
        DWELLING_COUNT,
        "coalesce(n_works, 0) AS n_works",
        "median_rate",
        "budget_assumed",
        f"coalesce({AREA} * median_rate, budget_assumed) AS budget_revised",
    )


def recalibrate_rent(
    leases: DataFrame,
    dwellings: DataFrame,
    certificates: DataFrame,
    as_of_date: date = PLANNING_DATE,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compare preserved rent by postcode at the assumed rate and at the rate of leases active on ``as_of_date``."""
    postcode_totals = (
        scored(certificates, assumptions)
        .groupBy(POSTCODE)
        .agg(total(AREA).alias(AREA), total(RENT).alias("gain_assumed"))
    )
    return postcode_totals.join(
        rent_rates_by_postcode(leases, dwellings, as_of_date), POSTCODE, "left"
    ).selectExpr(
        POSTCODE,
        "coalesce(n_leases, 0) AS n_leases",
        "local_rent",
        "gain_assumed",
        f"coalesce({AREA} * local_rent * 12, gain_assumed) AS gain_revised",
    )


def recalibrate_priorities(
    certificates: DataFrame,
    cost_rates: DataFrame,
    rent_rates: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Rescore each candidate using the output of :func:`median_invoiced_rates` and :func:`rent_rates_by_postcode`.

    A missing rate falls back to its assumed value. The original score is returned as ``score_assumed``.
    """
    candidates = get_candidates(certificates, assumptions).withColumnRenamed(
        SCORE, "score_assumed"
    )
    candidates = small_lookup_join(
        candidates, cost_rates, _RATE_GROUP_KEYS, "left", nulls_match=True
    )
    candidates = small_lookup_join(candidates, rent_rates, [POSTCODE], "left")
    assumption_cols = {
        name: F.lit(float(value)) for name, value in asdict(assumptions).items()
    }
    for name, observed_col in {
        "cost_g": "median_rate",
        "cost_f": "median_rate",
        "rent": "local_rent",
    }.items():
        assumption_cols[name] = F.coalesce(observed_col, assumption_cols[name])
    rescored = with_metrics(candidates.withColumns(assumption_cols), FROM_COLUMNS)
    return rescored.select(
        ID, "median_rate", "local_rent", COST, RENT, SCORE, "score_assumed"
    )
