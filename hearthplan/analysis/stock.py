"""Housing stock reports by location, age and regulatory deadline."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthplan.analysis.dashboard import count_dwellings_by
from hearthplan.functions.numbers import total_or_zero
from hearthplan.functions.scoring import (
    ban_start_date,
    is_label_g,
    is_scorable,
    rental_gain,
)
from hearthplan.operators.ordered import with_rank
from hearthplan.operators.quantiles import build_distribution, median
from hearthplan.operators.skew import join_groups
from hearthplan.policy import LETTING_BAN_DATES, DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import (
    AREA,
    BILL,
    BUILDING_TYPE,
    COMMUNE,
    CONSUMPTION,
    DEPARTMENT,
    DWELLING_COUNT,
    EXPIRY_DATE,
    YEAR_BUILT,
)
from hearthplan.sources.scratch import materialize

DEADLINES = tuple(LETTING_BAN_DATES.values())


def communes_by_count(certificates: DataFrame) -> DataFrame:
    """Count dwellings by commune name, in descending order. Same-named communes in different departments are merged."""
    return count_dwellings_by(certificates, COMMUNE).orderBy(
        F.desc(DWELLING_COUNT), F.asc_nulls_last(COMMUNE)
    )


def rank_communes(certificates: DataFrame) -> DataFrame:
    """Return :func:`communes_by_count` with a rank column. Ties share a rank."""
    ranked = with_rank(
        materialize(count_dwellings_by(certificates, COMMUNE)),
        [],
        F.col(DWELLING_COUNT),
        "count_rank",
    )
    return ranked.orderBy("count_rank", F.asc_nulls_last(COMMUNE))


def ban_exposure(
    certificates: DataFrame,
    as_of_dates: Sequence[date] = DEADLINES,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Count dwellings under a letting ban and sum their annual rent, per department and as-of date."""

    def aggregate_exposure(as_of: date) -> Column:
        is_banned = ban_start_date() <= as_of
        return F.struct(
            F.lit(as_of).alias("as_of"),
            F.count("*").alias(DWELLING_COUNT),
            F.count_if(is_banned).alias("n_banned"),
            F.count_if(is_banned & (F.col(EXPIRY_DATE) < as_of)).alias(
                "n_banned_expired"
            ),
            total_or_zero(
                F.when(is_banned & (F.col(AREA) > 0), rental_gain(assumptions))
            ).alias("rent_at_stake"),
        )

    exposures = F.array(
        *[aggregate_exposure(as_of) for as_of in sorted(set(as_of_dates))]
    )
    return (
        certificates.groupBy(DEPARTMENT)
        .agg(exposures.alias("days"))
        .select(DEPARTMENT, F.inline("days"))
    )


def expiry_calendar(certificates: DataFrame) -> DataFrame:
    """Count expiring certificates per department and month, with a running total."""
    monthly_counts = certificates.groupBy(
        DEPARTMENT, F.trunc(EXPIRY_DATE, "month").alias("expiry_month")
    ).agg(F.count("*").alias("n_expiring"), F.count_if(is_label_g()).alias("n_g"))
    # Each window partition has one row per calendar month, regardless of department size.
    window = Window.partitionBy(DEPARTMENT)
    has_expiry = F.col("expiry_month").isNotNull()
    expiring_sum = F.sum(F.when(has_expiry, F.col("n_expiring")))
    cumulative = F.when(has_expiry, expiring_sum.over(window.orderBy("expiry_month")))
    return monthly_counts.withColumns(
        {
            "n_expired_so_far": cumulative,
            "share_expired": cumulative / expiring_sum.over(window),
        }
    )


def summarise_by_decade_and_type(certificates: DataFrame) -> DataFrame:
    """Return the G share, median consumption and bill, and area-weighted consumption per building type and decade built."""
    keys = [BUILDING_TYPE, "decade"]
    stock = certificates.withColumn(
        "decade", (F.floor(F.col(YEAR_BUILT) / 10) * 10).cast("int")
    )
    area = F.when(is_scorable(), F.col(AREA))
    aggregates = stock.groupBy(*keys).agg(
        F.count("*").alias(DWELLING_COUNT),
        (F.count_if(is_label_g()) / F.count("*")).alias("share_g"),
        (F.sum(area * F.col(CONSUMPTION)) / F.sum(area)).alias("weighted_consumption"),
    )
    medians = (
        build_distribution(
            stock.unpivot(keys, [CONSUMPTION, BILL], "measure", "amount"),
            [*keys, "measure"],
            "amount",
        )
        .agg(median().alias("median"))
        .groupBy(*keys)
        .agg(
            F.expr(
                f"max(if(measure = '{CONSUMPTION}', median, NULL)) AS median_consumption"
            ),
            F.expr(f"max(if(measure = '{BILL}', median, NULL)) AS median_bill"),
        )
    )
    return join_groups(aggregates, medians, keys, "left").select(
        *keys,
        DWELLING_COUNT,
        "share_g",
        "median_consumption",
        "median_bill",
        "weighted_consumption",
    )
