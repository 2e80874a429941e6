"""Historical dashboard KPIs, reconstructed from the typed table and the change feed."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthplan.analysis.priorities import scorable, with_metrics
from hearthplan.functions.dates import utc_date
from hearthplan.functions.figures import merge_kpi_aggregates, partial_kpi_aggregates
from hearthplan.loading.constraints import accepted, with_rejection_reason
from hearthplan.operators.ordered import first_row_per_group
from hearthplan.policy import DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import DEPARTMENT, ID, REPORTING_COLUMNS


def monthly_kpis(
    certificates: DataFrame,
    feed: DataFrame,
    first_month: date,
    n_months: int,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute the five KPIs per department at each UTC month end at which it had scored dwellings.

    Each certificate version is valid for an interval of months, indexed from 0. Versions are
    pre-aggregated by interval, and only those partial aggregates are exploded into months.
    """
    start = F.lit(first_month.replace(day=1))
    month_index = F.months_between(
        F.trunc(utc_date("changed_at"), "month"), start
    ).cast("int")
    messages = accepted(with_rejection_reason(feed)).withColumn(
        "since", F.greatest(month_index, F.lit(0))
    )
    messages = messages.filter(F.col("since") < n_months)

    # Only a month's latest message affects its snapshot, so each window partition has at most one row per month.
    changes = first_row_per_group(
        messages, [ID, "since"], [F.desc("changed_at"), F.desc("message_id")]
    )
    changes = changes.withColumn(
        "until", F.lead("since").over(Window.partitionBy(ID).orderBy("since"))
    )
    first_changes = messages.groupBy(ID).agg(F.min("since").alias("until"))
    initial_versions = certificates.join(first_changes, ID, "left").withColumn(
        "since", F.lit(0)
    )

    columns = [
        *REPORTING_COLUMNS,
        "since",
        F.coalesce("until", F.lit(n_months)).alias("until"),
    ]
    versions = initial_versions.select(*columns).union(
        changes.filter("NOT withdrawn").select(*columns)
    )
    return (
        with_metrics(scorable(versions.filter("since < until")), assumptions)
        .groupBy(DEPARTMENT, "since", "until")
        .agg(*partial_kpi_aggregates())
        .withColumn("month", F.explode(F.sequence("since", F.col("until") - 1)))
        .groupBy(DEPARTMENT, F.add_months(start, "month").alias("month_start"))
        .agg(*merge_kpi_aggregates())
    )
