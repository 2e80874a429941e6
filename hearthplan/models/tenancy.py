"""Survival analysis of lease durations, to estimate when active leases will end."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthplan.operators.ordered import with_window_columns, running_total
from hearthplan.operators.skew import small_lookup_join
from hearthplan.policy import PLANNING_DATE
from hearthplan.sources.scratch import materialize


def estimate_lease_end_probabilities(
    leases: DataFrame, as_of_date: date = PLANNING_DATE, horizon_days: int = 365
) -> DataFrame:
    """Return the Kaplan-Meier probability that each lease active on ``as_of_date`` ends within ``horizon_days``.

    Leases whose end date has not yet passed are treated as right-censored. The estimate uses one row per
    distinct duration, so its size scales with the date range rather than the number of leases.
    """
    has_ended = F.coalesce(F.col("end_date") < as_of_date, F.lit(False))
    last_observed = F.when(has_ended, F.col("end_date")).otherwise(
        F.date_sub(F.lit(as_of_date), 1)
    )
    durations = materialize(
        leases.filter(F.col("start_date") <= as_of_date)
        .filter("end_date IS NULL OR end_date >= start_date")
        .select(
            "lease_id",
            "dwelling_id",
            has_ended.alias("ended"),
            F.datediff(last_observed, "start_date").alias("length"),
        )
        .distinct()
    )
    duration_counts = durations.groupBy("length").agg(
        F.count("*").alias("leaving"), F.count_if("ended").alias("ending")
    )
    life_table = with_window_columns(
        duration_counts, [], [F.desc("length")], at_risk=running_total("leaving")
    )

    # The look-ahead window can extend into the next bucket, so each row is also copied into the previous one.
    bucket = F.floor(F.col("length") / horizon_days)
    horizon_window = (
        Window.partitionBy("stretch").orderBy("length").rangeBetween(1, horizon_days)
    )
    survival_probability = F.coalesce(
        F.product(F.expr("1 - ending / at_risk")).over(horizon_window), F.lit(1.0)
    )
    end_probabilities = (
        life_table.withColumn("stretch", F.explode(F.array(bucket, bucket - 1)))
        .withColumn("end_probability", 1 - survival_probability)
        .filter(F.col("stretch") == bucket)
        .select("length", "end_probability")
    )
    return small_lookup_join(
        durations.filter("NOT ended"), end_probabilities, ["length"]
    ).selectExpr("lease_id", "dwelling_id", "length + 1 AS age_days", "end_probability")
