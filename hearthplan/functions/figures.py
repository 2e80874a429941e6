"""Aggregate expressions for the dashboard's five KPIs over scored dwellings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthplan.functions.numbers import total
from hearthplan.schema import (
    COST,
    DWELLING_COUNT,
    MEAN_SCORE,
    RENT,
    SAVING,
    SCORE,
    TOTAL_COST,
    TOTAL_RENT,
    TOTAL_SAVING,
)

TOTALS = {COST: TOTAL_COST, RENT: TOTAL_RENT, SAVING: TOTAL_SAVING}


def kpi_aggregates() -> list[Column]:
    """Return aggregates for dwelling count, renovation budget, preserved rent, energy saving and unweighted mean score.

    Every scored dwelling has a non-null rent, so counting rents excludes the unmatched rows of an outer join.
    """
    return [
        F.count(RENT).alias(DWELLING_COUNT),
        *[total(column).alias(alias) for column, alias in TOTALS.items()],
        F.try_divide(total(SCORE), F.count(SCORE)).alias(MEAN_SCORE),
    ]


def partial_kpi_aggregates() -> list[Column]:
    """Return partial KPI aggregates that can be combined by :func:`merge_kpi_aggregates`."""
    return [
        F.count(RENT).alias(DWELLING_COUNT),
        *[total(column).alias(column) for column in [*TOTALS, SCORE]],
        F.count(SCORE).alias("n_scores"),
    ]


def merge_kpi_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum(DWELLING_COUNT), F.lit(0)).alias(DWELLING_COUNT),
        *[total(column).alias(alias) for column, alias in TOTALS.items()],
        F.try_divide(total(SCORE), F.sum("n_scores")).alias(MEAN_SCORE),
    ]
