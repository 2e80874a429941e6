"""Apply the scoring model to typed certificates. All transformations are narrow (no shuffle)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.functions.money import OUTSIZED_UNIT, money
from hearthplan.functions.scoring import (
    build_metric_expressions,
    is_poor_label,
    is_scorable,
)
from hearthplan.policy import DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import AREA, COST, METRIC_COLUMNS, REPORTING_COLUMNS


def scorable(certificates: DataFrame) -> DataFrame:
    """Filter to certificates with a positive area and a known consumption, regardless of label."""
    return certificates.filter(is_scorable())


def select_reporting_columns(certificates: DataFrame) -> DataFrame:
    return certificates.select(*REPORTING_COLUMNS)


def with_metrics(
    certificates: DataFrame, assumptions: Assumptions | None = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add renovation cost, preserved rent, energy saving and priority score columns."""
    metric_exprs = build_metric_expressions(assumptions)
    return certificates.withColumns(
        {name: F.expr(metric_exprs[name]) for name in METRIC_COLUMNS}
    )


def scored(
    certificates: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Build the priority view: scorable certificates with their reporting columns and metrics."""
    return with_metrics(select_reporting_columns(scorable(certificates)), assumptions)


def get_candidates(
    certificates: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return the renovation candidates: scorable F and G certificates with all input columns and metrics."""
    return with_metrics(scorable(certificates).filter(is_poor_label()), assumptions)


def get_budget_candidates(
    certificates: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return :func:`get_candidates` with costs in :mod:`~hearthplan.functions.money` format for budget allocation."""
    scaled_cost = build_metric_expressions(
        assumptions, area=f"({AREA} / {OUTSIZED_UNIT!r}D)"
    )[COST]
    return get_candidates(certificates, assumptions).withColumn(
        COST, money(COST, scaled_cost)
    )
