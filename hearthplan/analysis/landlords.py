"""Landlord analyses: portfolios, buildings, occupancy and the impact of letting bans.

Dwellings get their metrics by joining on certificate id. Multiple dwellings may reference the same certificate.
"""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.analysis.priorities import get_candidates, with_metrics
from hearthplan.analysis.works import first_completion_dates
from hearthplan.functions.dates import is_lease_active
from hearthplan.functions.figures import kpi_aggregates
from hearthplan.functions.numbers import round_half_up, total
from hearthplan.functions.scoring import (
    ban_start_date,
    is_label_g,
    is_poor_label,
    is_scorable,
    urgency_bonus,
)
from hearthplan.operators.ordered import (
    with_window_columns,
    preceding_bit_or,
    group_row_number,
    with_rank,
)
from hearthplan.operators.skew import lookup_join
from hearthplan.policy import (
    LETTING_BAN_DATES,
    PLANNING_DATE,
    DEFAULT_ASSUMPTIONS,
    Assumptions,
)
from hearthplan.schema import (
    AREA,
    COST,
    METRIC_COLUMNS,
    ID,
    LABEL,
    RENT,
    SAVING,
    SCORE,
    TOTAL_COST,
)
from hearthplan.sources.scratch import materialize


def portfolio_kpis(
    dwellings: DataFrame,
    certificates: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Count each landlord's dwellings and those matched to a certificate, and compute KPIs for the scorable ones."""
    metrics = with_metrics(certificates, assumptions).select(
        ID,
        F.lit(True).alias("loaded"),
        *[F.when(is_scorable(), F.col(name)).alias(name) for name in METRIC_COLUMNS],
    )
    return (
        lookup_join(dwellings.select("landlord_id", ID), metrics, [ID], "left")
        .groupBy("landlord_id")
        .agg(
            F.count("*").alias("n_owned"),
            F.count("loaded").alias("n_matched"),
            *kpi_aggregates(),
        )
    )


def rank_buildings(
    dwellings: DataFrame,
    certificates: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Score each building that needs renovation and rank it within its landlord's portfolio."""
    weighted_gain = (F.col(RENT) + F.col(SAVING)) * urgency_bonus(assumptions)
    candidates = get_candidates(certificates, assumptions).select(
        ID, COST, weighted_gain.alias("gain")
    )
    buildings = (
        lookup_join(
            dwellings.filter("building_id IS NOT NULL"), candidates, [ID], "left"
        )
        .groupBy("landlord_id", "building_id")
        .agg(
            F.count("*").alias("n_owned"),
            F.count(COST).alias("n_to_renovate"),
            total(COST).alias(TOTAL_COST),
            round_half_up(f"try_divide(sum(gain), sum({COST}))", 4).alias(
                "building_score"
            ),
        )
        .filter("n_to_renovate > 0")
    )
    return with_rank(
        materialize(buildings),
        ["landlord_id"],
        F.col("building_score"),
        "landlord_rank",
    )


def get_occupancy(leases: DataFrame, as_of_date: date) -> DataFrame:
    """Return ``let_since`` and ``vacated_on`` (null if open-ended) for each dwelling leased on ``as_of_date``."""
    vacated_on = F.when(
        F.count("end_date") == F.count("*"), F.date_add(F.max("end_date"), 1)
    )
    return (
        leases.filter(is_lease_active(as_of_date))
        .groupBy("dwelling_id")
        .agg(F.max("start_date").alias("let_since"), vacated_on.alias("vacated_on"))
    )


def build_vacancy_roadmap(
    dwellings: DataFrame,
    certificates: DataFrame,
    leases: DataFrame,
    as_of_date: date = PLANNING_DATE,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Rank each landlord's renovation candidates by vacancy tier, then by descending score.

    Tiers: 1 = G and vacant; 2 = G and vacant within six months; 3 = F and vacant before its ban; 4 = all others.
    """
    candidates = lookup_join(
        dwellings,
        get_candidates(certificates, assumptions).select(ID, LABEL, SCORE),
        [ID],
    )
    is_vacant = F.col("let_since").isNull()
    free_from = F.col("free_from")
    tier = (
        F.when(is_label_g() & is_vacant, 1)
        .when(is_label_g() & (free_from <= F.add_months(F.lit(as_of_date), 6)), 2)
        .when(~is_label_g() & (free_from < LETTING_BAN_DATES["F"]), 3)
        .otherwise(4)
    )
    tiered = (
        candidates.join(get_occupancy(leases, as_of_date), "dwelling_id", "left")
        .withColumn(
            "free_from", F.when(is_vacant, as_of_date).otherwise(F.col("vacated_on"))
        )
        .select("dwelling_id", "landlord_id", "free_from", tier.alias("tier"), SCORE)
    )
    order_by = ["tier", F.desc(SCORE), "dwelling_id"]
    return with_window_columns(
        materialize(tiered), ["landlord_id"], order_by, pick_no=group_row_number()
    ).drop(SCORE)


def vacancy_rent_loss(
    dwellings: DataFrame,
    certificates: DataFrame,
    leases: DataFrame,
    year: int = LETTING_BAN_DATES["G"].year,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the vacant G dwelling count, vacant days and lost rent by landlord and month of ``year``.

    Each month's leased days are encoded as a bitmask. A dwelling's leases are combined with a bitwise OR,
    which avoids a sort and counts overlapping days only once.
    """
    days_in_month = {
        month: calendar.monthrange(year, month)[1] for month in range(1, 13)
    }

    def count_leased_days(month: int) -> Column:
        month_start = f"DATE '{date(year, month, 1)}'"
        start_bit = f"greatest(datediff(start_date, {month_start}), 0)"
        stop_bit = (
            f"least(datediff(end_date, {month_start}) + 1, {days_in_month[month]})"
        )
        day_mask = f"if({start_bit} < {stop_bit}, shiftleft(1L, {stop_bit}) - shiftleft(1L, {start_bit}), 0)"
        return F.expr(f"bit_count(bit_or({day_mask}))")

    def aggregate_vacancy(month: int) -> Column:
        vacant_days = f"({days_in_month[month]} - coalesce(let_days[{month - 1}], 0))"
        return F.struct(
            F.lit(date(year, month, 1)).alias("month_start"),
            F.expr(f"count_if({vacant_days} > 0) AS n_empty"),
            F.expr(f"sum({vacant_days}) AS empty_days"),
            (
                total(F.expr(f"{AREA} * {vacant_days}"))
                * assumptions.rent
                / days_in_month[month]
            ).alias("lost_rent"),
        )

    occupancy = (
        leases.filter(F.col("start_date") <= date(year, 12, 31))
        .filter(F.col("end_date").isNull() | (F.col("end_date") >= date(year, 1, 1)))
        .groupBy("dwelling_id")
        .agg(F.array(*map(count_leased_days, days_in_month)).alias("let_days"))
    )
    g_certificates = certificates.filter(is_label_g() & (F.col(AREA) > 0)).select(
        ID, AREA
    )
    return (
        lookup_join(dwellings, g_certificates, [ID])
        .join(occupancy, "dwelling_id", "left")
        .groupBy("landlord_id")
        .agg(F.array(*map(aggregate_vacancy, days_in_month)).alias("months"))
        .select("landlord_id", F.inline("months"))
    )


def find_leases_under_ban(
    leases: DataFrame,
    dwellings: DataFrame,
    certificates: DataFrame,
    renovations: DataFrame,
) -> DataFrame:
    """Return leases that started on or after the dwelling's letting ban and before any renovation was completed."""
    ban_dates = certificates.filter(is_poor_label()).select(
        ID, ban_start_date().alias("banned_from")
    )
    banned = lookup_join(
        dwellings, ban_dates.join(first_completion_dates(renovations), ID, "left"), [ID]
    )
    recent_leases = leases.filter(
        F.col("start_date") >= min(LETTING_BAN_DATES.values())
    ).filter("end_date IS NULL OR end_date >= start_date")
    return (
        lookup_join(
            recent_leases,
            banned.select("dwelling_id", "landlord_id", "banned_from", "renovated_on"),
            ["dwelling_id"],
        )
        .filter(
            "start_date >= banned_from AND (renovated_on IS NULL OR renovated_on > start_date)"
        )
        .select(
            "lease_id",
            "dwelling_id",
            "landlord_id",
            "start_date",
            "monthly_rent",
            "renovated_on",
        )
        .distinct()
    )


def rent_after_works(
    dwellings: DataFrame,
    certificates: DataFrame,
    renovations: DataFrame,
    leases: DataFrame,
    as_of_date: date = PLANNING_DATE,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute occupancy and rent for each renovated F or G dwelling from its first renovation to ``as_of_date``.

    Both bounds are exclusive. Where leases overlap, the one that started last takes precedence. Days are
    encoded as one bitmask per 64-day block, so the days attributed to a lease are its bits minus those
    set by higher-precedence leases.
    """
    poor_certificates = certificates.filter(is_poor_label() & (F.col(AREA) > 0)).select(
        ID, AREA
    )
    completed = poor_certificates.join(
        first_completion_dates(renovations).filter(F.col("renovated_on") < as_of_date),
        ID,
    )
    renovated = materialize(
        lookup_join(dwellings.select("dwelling_id", "landlord_id", ID), completed, [ID])
    )

    observed_bounds = {
        "first": F.unix_date(F.greatest("start_date", F.date_add("renovated_on", 1))),
        "last": F.unix_date(F.least("end_date", F.date_sub(F.lit(as_of_date), 1))),
    }
    matched_leases = lookup_join(
        leases.dropna(subset="start_date"),
        renovated.select("dwelling_id", "renovated_on"),
        ["dwelling_id"],
    )
    day_mask = "shiftleft(-1L, greatest(first - origin, 0)) & shiftrightunsigned(-1L, 63 - least(last - origin, 63))"
    lease_blocks = materialize(
        matched_leases.distinct()
        .withColumns(observed_bounds)
        .filter("first <= last")
        .withColumn(
            "origin", F.expr("explode(sequence(first - pmod(first, 64), last, 64))")
        )
        .select(
            "dwelling_id",
            "origin",
            "start_date",
            "lease_id",
            "monthly_rent",
            F.expr(day_mask).alias("days"),
        )
    )
    order_by = [F.desc("start_date"), F.desc("lease_id")]
    attributed_days = F.expr("bit_count(days & ~zeroifnull(taken))")
    rent_totals = (
        with_window_columns(
            lease_blocks,
            ["dwelling_id", "origin"],
            order_by,
            taken=preceding_bit_or("days"),
        )
        .groupBy("dwelling_id")
        .agg(
            F.sum(attributed_days).alias("let_days"),
            F.min("start_date").alias("first_start"),
            (
                total(attributed_days * F.greatest("monthly_rent", F.lit(0.0)))
                * 12
                / 365
            ).alias("rent_earned"),
        )
    )
    observed_days = F.datediff(F.lit(as_of_date), "renovated_on").cast("long") - 1
    return renovated.join(rent_totals, "dwelling_id", "left").select(
        "dwelling_id",
        "landlord_id",
        "renovated_on",
        observed_days.alias("observed_days"),
        F.zeroifnull("let_days").alias("let_days"),
        F.when(
            F.col("let_days") > 0,
            F.greatest("first_start", F.date_add("renovated_on", 1)),
        ).alias("first_let_on"),
        F.zeroifnull("rent_earned").alias("rent_earned"),
        (F.col(AREA) * assumptions.rent * 12 * observed_days / 365).alias(
            "rent_expected"
        ),
    )
