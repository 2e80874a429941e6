"""Approximate 0/1 knapsack solver that maximizes total value within a single budget."""

from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hearthplan.operators.ordered import (
    with_window_columns,
    top_n_per_group,
    running_total,
)
from hearthplan.sources.scratch import materialize


def solve_knapsack(
    items: DataFrame, budget: Decimal, tolerance: float = 0.01
) -> DataFrame:
    """Return the ``item`` keys of a selection that fits ``budget`` and is within ``tolerance`` of the optimum.

    ``items`` must have a unique ``item``, an integer ``value`` and a ``cost`` in euros with cent precision.
    Greedy selection by cost-to-value ratio falls short of the optimum by less than the value of the
    first item that does not fit, which is nearly always within tolerance. Otherwise, the few large
    (high-value) items are selected by dynamic programming and the small items fill the remaining
    budget (Ibarra and Kim, 1975).
    """
    eligible_df = items.filter((F.col("value") > 0) & (F.col("cost") <= budget))
    cumulative_df = _accumulate_by_cost_ratio(eligible_df, budget)
    within_budget = F.col("spent") <= budget
    greedy_value, upper_bound = cumulative_df.agg(
        F.max(F.when(within_budget, F.col("gained"))), F.max("gained")
    ).first()
    if upper_bound is None or greedy_value >= (1 - tolerance) * upper_bound:
        return cumulative_df.filter(within_budget).select("item")

    # The item that did not fit is affordable alone, so the optimum is at least half the upper bound.
    # Three approximations each lose at most max_error: scaling the large items' values, sampling the
    # small items' cumulative value at checkpoints, and stopping at the first small item that does not fit.
    max_error = tolerance * max(greedy_value, upper_bound - greedy_value) / 3
    small_items = _accumulate_by_cost_ratio(
        eligible_df.filter(F.col("value") <= max_error), budget
    )
    checkpoints = (
        small_items.filter(within_budget)
        .groupBy(F.floor(F.col("gained") / max(1, int(max_error))))
        .agg(F.min("spent").alias("spent"), F.min("gained").alias("gained"))
        .collect()
    )
    scale_factor = max(1, int(max_error * max_error / upper_bound))
    large_items = _collect_large_candidates(
        eligible_df.filter(F.col("value") > max_error),
        scale_factor,
        upper_bound,
        int(upper_bound / max_error),
    )
    selected_rows = _select_large_items(
        large_items,
        checkpoints,
        scale_factor,
        upper_bound // scale_factor,
        _cents(budget),
    )

    remaining_budget = budget - sum(row.cost for row in selected_rows)
    selected_large_df = eligible_df.filter(
        F.col("item").isin([row.item for row in selected_rows])
    )
    return (
        small_items.filter(F.col("spent") <= remaining_budget)
        .select("item")
        .union(selected_large_df.select("item"))
    )


def _cents(euros: Decimal) -> int:
    return int(euros * 100)


def _accumulate_by_cost_ratio(items: DataFrame, budget: Decimal) -> DataFrame:
    """Add running cost and value in cost-to-value order, keeping rows through the first that exceeds ``budget``."""
    order_by = [F.col("cost").cast("double") / F.col("value"), "item"]
    cumulative_df = with_window_columns(
        items, [], order_by, spent=running_total("cost"), gained=running_total("value")
    )
    return materialize(cumulative_df.filter(F.col("spent") - F.col("cost") <= budget))


def _collect_large_candidates(
    items: DataFrame, scale_factor: int, upper_bound: int, max_items: int
) -> list[Row]:
    """Collect the cheapest items for each scaled value, up to the number a feasible solution can contain.

    A more expensive item could be swapped for one of these, so pruning loses nothing. The number of
    candidates depends only on the tolerance.
    """
    scaled_df = items.withColumn("units", F.expr(f"value div {scale_factor}"))
    cheapest_df = top_n_per_group(
        scaled_df, ["units"], ["cost", "item"], max_items, "place"
    )
    return (
        cheapest_df.filter(
            F.col("place") * F.col("units") <= upper_bound // scale_factor
        )
        .orderBy("item")
        .collect()
    )


def _select_large_items(
    large_items: list[Row],
    checkpoints: list[Row],
    scale_factor: int,
    max_scaled_value: int,
    budget_cents: int,
) -> list[Row]:
    """Return the large items that maximize total value when small items fill the rest of ``budget_cents``."""
    min_cost = np.full(max_scaled_value + 1, budget_cents + 1, dtype=np.int64)
    min_cost[0] = 0
    improvement_masks = []
    for row in large_items:
        cost_with_item = min_cost[: -row.units] + _cents(row.cost)
        improvement_masks.append(np.packbits(cost_with_item < min_cost[row.units :]))
        min_cost[row.units :] = np.minimum(cost_with_item, min_cost[row.units :])

    cumulative_cost, cumulative_value = np.array(
        [(0, 0), *sorted((_cents(row.spent), row.gained) for row in checkpoints)]
    ).T
    feasible_values = np.flatnonzero(min_cost <= budget_cents)
    small_item_values = cumulative_value[
        np.searchsorted(
            cumulative_cost, budget_cents - min_cost[feasible_values], side="right"
        )
        - 1
    ]
    scaled_value = feasible_values[
        np.argmax(feasible_values * scale_factor + small_item_values)
    ]

    selected_rows = []
    for row, mask in zip(reversed(large_items), reversed(improvement_masks)):
        if scaled_value >= row.units and np.unpackbits(mask)[scaled_value - row.units]:
            selected_rows.append(row)
            scaled_value -= row.units
    return selected_rows
