"""Completed renovations compared with the model's estimates, and the remaining backlog."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.analysis.priorities import get_candidates
from hearthplan.functions.dates import explode_months, utc_date
from hearthplan.functions.numbers import total, total_or_zero
from hearthplan.policy import DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import AREA, CONSUMPTION, COST, DEPARTMENT, ID, SAVING


def first_completion_dates(renovations: DataFrame) -> DataFrame:
    """Return the earliest completion date for each certificate with a completed renovation."""
    completed = renovations.dropna(subset=[ID, "completed_at"])
    return completed.groupBy(ID).agg(
        F.min(utc_date("completed_at")).alias("renovated_on")
    )


def outcomes(
    renovations: DataFrame,
    certificates: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compare estimated and actual costs and savings for each renovated candidate."""
    consumption_after = F.col("conso_apres")
    latest_measurement = F.max(
        F.when(
            consumption_after.isNotNull(),
            F.struct("completed_at", "work_id", "conso_apres"),
        )
    )
    actuals = (
        renovations.select("work_id", ID, "completed_at", "invoiced_eur", "conso_apres")
        .distinct()
        .groupBy(ID)
        .agg(
            F.count("*").alias("n_works"),
            total("invoiced_eur").alias("invoiced_total"),
            latest_measurement["conso_apres"].alias("conso_apres"),
        )
    )
    return (
        get_candidates(certificates, assumptions)
        .join(actuals, ID)
        .select(
            ID,
            "n_works",
            COST,
            "invoiced_total",
            consumption_after,
            F.col(SAVING).alias("saving_expected"),
            (
                (F.col(CONSUMPTION) - consumption_after)
                * F.col(AREA)
                * assumptions.price
            ).alias("saving_achieved"),
            (consumption_after <= assumptions.target_conso).alias("on_target"),
        )
    )


def monthly_backlog(
    certificates: DataFrame,
    renovations: DataFrame,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2025, 12, 1),
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return renovated and remaining candidate counts, and the remaining cost, per department and month."""
    completion_month = F.col("done_in")
    month = F.col("month_start")
    is_pending = completion_month.isNull() | (completion_month > month)
    return (
        get_candidates(certificates, assumptions)
        .join(first_completion_dates(renovations), ID, "left")
        .groupBy(DEPARTMENT, F.trunc("renovated_on", "month").alias("done_in"))
        .agg(F.count("*").alias("n"), total(COST).alias(COST))
        .withColumn("month_start", explode_months(first_month, last_month))
        .groupBy(DEPARTMENT, "month_start")
        .agg(
            F.sum(F.when(completion_month == month, F.col("n")).otherwise(0)).alias(
                "n_renovated"
            ),
            F.sum(F.when(is_pending, F.col("n")).otherwise(0)).alias("n_remaining"),
            total_or_zero(F.when(is_pending, F.col(COST))).alias("budget_remaining"),
        )
    )
