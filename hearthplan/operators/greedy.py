"""Greedy item selection under per-group budgets, skipping items that exceed the remaining budget."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthplan.operators.ordered import (
    SortKeys,
    with_window_columns,
    group_row_number,
    running_total,
)
from hearthplan.operators.skew import hot_key_filter, join_groups
from hearthplan.sources.scratch import materialize


def select_greedily_within_budgets(
    items: DataFrame, group_key: str, order_by: SortKeys, cost_col: str
) -> DataFrame:
    """Scan each group in ``order_by`` order and select every item that fits its remaining budget.

    ``items`` must have a non-negative ``cost_col`` and the group's ``budget``, both in euros with cent
    precision, and is scanned more than once. Greedy selection is inherently sequential, so it runs in
    passes that each at least halve a group's remaining budget. Passes run within a single task for
    regular groups and across the cluster for hot groups.
    """
    items = items.filter(F.col(cost_col) <= F.col("budget"))
    selected_dfs = []
    while (is_hot := hot_key_filter(items, [group_key])) is not None:
        selected_dfs.append(
            _select_in_batches(items.filter(~is_hot), group_key, order_by, cost_col)
        )
        selected_df, items = _run_budget_halving_pass(
            items.filter(is_hot), group_key, order_by, cost_col
        )
        selected_dfs.append(selected_df)
    return reduce(
        DataFrame.unionByName,
        selected_dfs,
        _select_in_batches(items, group_key, order_by, cost_col),
    ).drop("budget")


def _select_in_batches(
    items: DataFrame, group_key: str, order_by: SortKeys, cost_col: str
) -> DataFrame:
    """Run the passes of :func:`_run_budget_halving_pass`, vectorized over all groups in each Arrow batch."""

    def grouped_cumsum(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        # Even if the sum overflows, the difference is still correct up to each group's cutoff item.
        totals = np.cumsum(values)
        return totals - (totals - values)[np.searchsorted(group_ids, group_ids)]

    def select_in_partition(batches):
        carried_budget = 0
        for batch in batches:
            is_group_start = batch["_opens"].to_numpy(zero_copy_only=False)
            cents = batch["_cents"].to_numpy()
            group_ids = np.cumsum(is_group_start)
            remaining = np.append(
                carried_budget, batch["_budget_cents"].to_numpy()[is_group_start]
            )
            is_selected = np.zeros(len(batch), bool)
            pending = np.arange(len(batch))
            while len(
                pending := pending[cents[pending] <= remaining[group_ids[pending]]]
            ):
                costs = cents[pending]
                pending_groups = group_ids[pending]
                is_cheap = costs * 2 <= remaining[pending_groups]
                spent = grouped_cumsum(costs * is_cheap, pending_groups)
                is_cutoff = np.where(
                    is_cheap,
                    spent > remaining[pending_groups],
                    spent + costs <= remaining[pending_groups],
                )
                is_resolved = grouped_cumsum(is_cutoff, pending_groups) == is_cutoff
                newly_selected = is_resolved & (is_cheap != is_cutoff)
                np.subtract.at(
                    remaining, pending_groups[newly_selected], costs[newly_selected]
                )
                is_selected[pending[newly_selected]], pending = (
                    True,
                    pending[~is_resolved],
                )
            carried_budget = remaining[-1]
            yield batch.filter(pa.array(is_selected))

    helper_columns = {
        "_opens": F.row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
        == 1,
        "_cents": (F.col(cost_col) * 100).cast("long"),
        "_budget_cents": (F.col("budget") * 100).cast("long"),
    }
    sorted_df = items.withColumns(helper_columns).sortWithinPartitions(
        group_key, *order_by
    )
    return sorted_df.mapInArrow(select_in_partition, sorted_df.schema).drop(
        *helper_columns
    )


def _run_budget_halving_pass(
    items: DataFrame, group_key: str, order_by: SortKeys, cost_col: str
) -> tuple[DataFrame, DataFrame]:
    """Process each hot group through its cutoff item.

    Returns the selected items and the pending items, whose ``budget`` is set to the remaining amount.

    An item is cheap if it costs at most half the budget, and expensive otherwise. The cutoff is the
    first item that is either cheap and does not fit, or expensive and does fit. Before it, exactly the
    cheap items are selected, so a running total gives the remaining budget at every item. After it,
    less than half the budget remains.

    The broadcast holds one row per hot group, of which there are at most two per shuffle partition.
    """
    cost = F.col(cost_col)
    budget = F.col("budget")
    spent = F.col("_spent")
    is_cheap = cost * 2 <= budget
    cheap_total = running_total(F.when(is_cheap, cost).otherwise(0))
    cumulative_df = materialize(
        with_window_columns(
            items, [group_key], order_by, _place=group_row_number(), _spent=cheap_total
        )
    )

    cutoff_candidates = cumulative_df.filter(
        F.when(is_cheap, spent > budget).otherwise(spent + cost <= budget)
    )
    remaining_budget = budget - spent + F.when(is_cheap, cost).otherwise(-cost)
    cutoffs = cutoff_candidates.groupBy(group_key).agg(
        F.min("_place").alias("_turn"),
        F.min_by(remaining_budget, "_place")
        .cast(items.schema["budget"].dataType)
        .alias("_left"),
    )
    joined_df = join_groups(cumulative_df, F.broadcast(cutoffs), [group_key], "left")

    position, cutoff = F.col("_place"), F.col("_turn")
    selected_df = joined_df.filter(
        F.when(is_cheap, cutoff.isNull() | (position < cutoff)).otherwise(
            position == cutoff
        )
    )
    pending_df = joined_df.filter(
        (position > cutoff) & (cost <= F.col("_left"))
    ).withColumn("budget", F.col("_left"))
    return selected_df.select(*items.columns), pending_df.select(*items.columns)
