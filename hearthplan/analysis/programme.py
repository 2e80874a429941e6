"""Schedule a multi-year renovation programme that aims to minimize each landlord's lost rent.

Planning rules:

- A letting ban does not terminate an active lease. A dwelling stops earning rent once it is both banned
  and vacant, and resumes when renovated. An open-ended lease is treated as ending at its next renewal.
- Renovations cover a whole lot: all of a landlord's F and G dwellings in one building.
- Renovations take place at the start of a plan year. Any remaining tenant is rehoused, at a cost
  expressed in months of rent.
- A landlord's annual budget is a share of their total renovation cost. Unspent budget carries over.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.analysis.landlords import get_occupancy
from hearthplan.analysis.priorities import get_budget_candidates
from hearthplan.functions.money import (
    LONG_RANGE,
    PRICE,
    in_euros,
    price,
    share_of,
    summed,
)
from hearthplan.functions.numbers import total
from hearthplan.functions.scoring import ban_start_date, is_label_g
from hearthplan.operators.greedy import select_greedily_within_budgets
from hearthplan.operators.skew import lookup_join, with_group_aggregates
from hearthplan.policy import PLANNING_DATE, DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import COST, ID, LABEL, RENT
from hearthplan.sources.scratch import materialize


@dataclass(frozen=True)
class ProgrammeTerms:
    start: date = PLANNING_DATE
    years: int = 5
    yearly_share: float = (
        0.1  # annual budget as a fraction of the landlord's total renovation cost
    )
    rehousing_months: float = (
        3.0  # months of rent lost when renovating an occupied dwelling
    )
    lease_years: int = 3  # renewal interval for open-ended leases


FIVE_YEAR_PLAN = ProgrammeTerms()


def build_works_programme(
    dwellings: DataFrame,
    certificates: DataFrame,
    leases: DataFrame,
    terms: ProgrammeTerms = FIVE_YEAR_PLAN,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return every lot with its ``works_date`` (null if unfunded) and the rent lost over the plan.

    Each year's budget goes first to the lots whose loss per euro would grow fastest if delayed.
    A funded lot is then scheduled on the remaining date with the lowest loss, which may mean waiting
    for its tenants to leave. Its funding stays reserved, so no budget is exceeded. This is a greedy
    heuristic: an exact solution requires solving a knapsack problem for every year.
    """
    lots = materialize(
        lots_with_losses(dwellings, certificates, leases, terms, assumptions)
    )
    priced_lots = materialize(
        with_group_aggregates(
            lots, ["landlord_id"], summed("cost").alias("whole_cost")
        ).select(
            "landlord_id",
            "first_dwelling_id",
            "losses",
            "lot_cost",
            price("cost", "whole_cost", LONG_RANGE).alias("price"),
            price("whole_cost", "whole_cost", LONG_RANGE).alias("whole_price"),
        )
    )
    funded_lots = priced_lots.select(
        "landlord_id", "first_dwelling_id", "price", F.lit(0).alias("funded_in")
    ).limit(0)
    for year in range(terms.years):
        newly_funded = _allocate_year_budget(
            priced_lots, funded_lots, year, terms
        ).withColumn("funded_in", F.lit(year))
        funded_lots = funded_lots.union(
            materialize(newly_funded.select(*funded_lots.columns))
        )
    lots = lots.join(
        funded_lots.select("first_dwelling_id", "funded_in"),
        "first_dwelling_id",
        "left",
    )

    feasible_losses = f"slice(losses, funded_in + 1, {terms.years} - funded_in)"
    scheduled = lots.withColumn(
        "year",
        F.expr(
            f"funded_in + int(array_position({feasible_losses}, array_min({feasible_losses}))) - 1"
        ),
    )
    return scheduled.select(
        "landlord_id",
        "building_id",
        "first_dwelling_id",
        "n_dwellings",
        "n_g",
        "lot_cost",
        F.add_months(F.lit(terms.start), F.col("year") * 12).alias("works_date"),
        F.expr(f"losses[coalesce(year, {terms.years})] AS rent_lost"),
        F.expr(f"losses[{terms.years}] AS rent_lost_without_works"),
    )


def lots_with_losses(
    dwellings: DataFrame,
    certificates: DataFrame,
    leases: DataFrame,
    terms: ProgrammeTerms = FIVE_YEAR_PLAN,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each lot with a ``losses`` array holding the rent lost if it is renovated in each plan year.

    The last element is the rent lost if the lot is never renovated.
    """
    plan_start = F.lit(terms.start)
    lease_months = terms.lease_years * 12
    next_renewal = F.add_months(
        "let_since",
        (
            (F.floor(F.months_between(plan_start, "let_since") / lease_months) + 1)
            * lease_months
        ).cast("int"),
    )
    candidates = (
        lookup_join(
            dwellings,
            get_budget_candidates(certificates, assumptions).select(
                ID, LABEL, COST, RENT
            ),
            [ID],
        )
        .join(get_occupancy(leases, terms.start), "dwelling_id", "left")
        .withColumn("free_from", F.coalesce("vacated_on", next_renewal, plan_start))
        .withColumn("idle_from", F.greatest("free_from", ban_start_date()))
    )

    def sum_rent_loss(year: int) -> Column:
        works_date = F.add_months(plan_start, 12 * year)
        idle_years = F.greatest(F.datediff(works_date, "idle_from"), F.lit(0)) / 365.25
        rehousing_years = terms.rehousing_months / 12 if year < terms.years else 0.0
        return total(
            F.col(RENT)
            * F.when(F.col("free_from") > works_date, rehousing_years).otherwise(
                idle_years
            )
        )

    standalone_key = F.when(F.col("building_id").isNull(), F.col("dwelling_id")).alias(
        "lone_dwelling"
    )
    return (
        candidates.groupBy("landlord_id", "building_id", standalone_key)
        .agg(
            F.min("dwelling_id").alias("first_dwelling_id"),
            F.count("*").alias("n_dwellings"),
            F.count_if(is_label_g()).alias("n_g"),
            summed(COST).alias("cost"),
            F.array(*map(sum_rent_loss, range(terms.years + 1))).alias("losses"),
        )
        .withColumn("lot_cost", in_euros("cost"))
        .drop("lone_dwelling")
    )


def _allocate_year_budget(
    lots: DataFrame, funded_lots: DataFrame, year: int, terms: ProgrammeTerms
) -> DataFrame:
    """Select the lots to fund in plan year ``year`` (zero-based), given the ``funded_lots`` from earlier years."""
    losses = F.col("losses")
    reduces_loss = (
        F.array_min(F.slice(losses, year + 1, terms.years)) < losses[terms.years]
    )
    growth_rates = [
        (losses[later_year] - losses[year]) / (later_year - year)
        for later_year in range(year + 1, terms.years + 1)
    ]
    urgency = F.array_max(F.array(*growth_rates)) / F.greatest("lot_cost", F.lit(0.01))
    cumulative_budget = share_of(
        F.col("whole_price"), Decimal(str(terms.yearly_share)) * (year + 1)
    )

    committed_spend = funded_lots.groupBy("landlord_id").agg(
        F.sum("price").alias("committed")
    )
    remaining_budget = (cumulative_budget - F.zeroifnull("committed")).cast(PRICE)
    unfunded_lots = (
        lookup_join(lots.filter(reduces_loss), committed_spend, ["landlord_id"], "left")
        .select(
            "landlord_id",
            "first_dwelling_id",
            "price",
            urgency.alias("urgency"),
            remaining_budget.alias("budget"),
        )
        .join(funded_lots.select("first_dwelling_id"), "first_dwelling_id", "anti")
    )
    return select_greedily_within_budgets(
        unfunded_lots, "landlord_id", [F.desc("urgency"), "first_dwelling_id"], "price"
    )
