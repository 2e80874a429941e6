"""Distributed exact medians and quantiles. Spark's built-ins hold all of a group's distinct values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hearthplan.operators.ordered import with_window_columns, group_sum, running_total
from hearthplan.sources.scratch import materialize


def build_distribution(
    df: DataFrame, group_keys: Sequence[str], value_col: str, weight: str | None = None
) -> GroupedData:
    """Build each group's cumulative distribution of non-null values, ready for ``agg`` with this module's aggregates.

    Rows are aggregated to one per distinct value before sorting.
    """
    value_weights = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_keys, F.col(value_col).alias("_level"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("_mass"))
    )
    cumulative_df = with_window_columns(
        materialize(value_weights),
        group_keys,
        ["_level"],
        _through=running_total("_mass"),
        _total=group_sum("_mass"),
    )
    return cumulative_df.groupBy(*group_keys)


def total_weight() -> Column:
    """Return the number of values, or their total weight if weighted."""
    return F.sum("_mass")


def quantile(percent: int) -> Column:
    """Return the smallest value whose cumulative weight reaches ``percent`` percent of the total."""
    return F.min(
        F.when(F.col("_through") * 100 >= F.col("_total") * percent, F.col("_level"))
    )


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_median = F.min(
        F.when(F.col("_through") * 2 > F.col("_total"), F.col("_level"))
    )
    return quantile(50) / 2 + upper_median / 2
