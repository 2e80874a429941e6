"""Test operators against plain Python references, with and without skew handling."""

import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearthplan.operators import graphs, greedy, ordered, proximity, quantiles, skew
from tests.support import physical_plan, values


def generate_skewed_rows(seed, count=120):
    """Generate (group, key, amount) rows with one hot group, a large null group and many ties."""
    rng = random.Random(seed)
    groups = ["hot"] * 10 + [None] * 5 + list("abcdefgh")
    return [
        (rng.choice(groups), key, rng.choice([0, 5, 5, 5, rng.randrange(60)]))
        for key in range(count)
    ]


def create_skewed_df(spark, rows):
    return spark.createDataFrame(rows, "group string, key int, amount long")


def group_rows(rows):
    return {group: [row for row in rows if row[0] == group] for group, _, _ in rows}


def test_hot_key_filter_matches_only_frequent_keys(strained):
    df = create_skewed_df(strained, generate_skewed_rows(1, count=1000))
    assert values(
        df.filter(skew.hot_key_filter(df, ["group"])).select("group").distinct(),
        "group",
    ) == [None, "hot"]
    assert skew.hot_key_filter(df, ["key"]) is None


def test_large_input_is_detected_from_first_partition(strained):
    failing_df = strained.range(4000, numPartitions=40).filter(
        "assert_true(id < 100) IS NULL"
    )
    assert skew.hot_key_filter(failing_df, []) is not None


def test_hot_group_is_split_across_partitions(strained):
    df = strained.range(600).selectExpr("if(id % 3 = 0, -1, id) AS group", "id")
    numbered_df = ordered.with_window_columns(
        df, ["group"], ["id"], place=ordered.group_row_number()
    )
    partition_sizes = Counter(
        row.task
        for row in numbered_df.withColumn("task", F.spark_partition_id()).collect()
        if row.group < 0
    )
    assert max(partition_sizes.values()) <= 70


@pytest.mark.parametrize("by", [["group"], []])
def test_window_columns_match_reference(either_spark, by):
    rows = generate_skewed_rows(2)
    window_columns = {
        "place": ordered.group_row_number(),
        "so_far": ordered.running_total("amount"),
        "whole": ordered.group_sum("amount"),
        "least": ordered.group_min("key"),
        "lowest_before": ordered.preceding_min("key"),
        "highest_before": ordered.preceding_max("key"),
    }
    result_df = ordered.with_window_columns(
        create_skewed_df(either_spark, rows),
        by,
        [F.desc("amount"), "key"],
        **window_columns
    )
    assert result_df.columns == ["group", "key", "amount", *window_columns]

    expected = []
    for members in group_rows(rows).values() if by else [rows]:
        _, keys, amounts = zip(*sorted(members, key=lambda row: (-row[2], row[1])))
        for i, key in enumerate(keys):
            preceding_bounds = min(keys[:i], default=None), max(keys[:i], default=None)
            expected.append(
                (
                    key,
                    i + 1,
                    sum(amounts[: i + 1]),
                    sum(amounts),
                    min(keys),
                    *preceding_bounds,
                )
            )
    assert values(result_df, "key", *window_columns) == sorted(expected)


def test_next_value_skips_all_null_slices(either_spark):
    rows = generate_skewed_rows(11)
    sparse_df = create_skewed_df(either_spark, rows).withColumn(
        "mark", F.expr("if(key % 29 = 0, key, NULL)")
    )
    result_df = ordered.with_window_columns(
        sparse_df, ["group"], ["key"], ahead=ordered.next_value("mark")
    )
    marks = {
        group: [row[1] for row in members if row[1] % 29 == 0]
        for group, members in group_rows(rows).items()
    }
    expected = [
        (key, next((mark for mark in marks[group] if mark > key), None))
        for group, key, _ in rows
    ]
    assert values(result_df, "key", "ahead") == expected


@pytest.mark.parametrize("weighted", [False, True])
def test_tied_rows_share_rank(either_spark, weighted):
    rows = generate_skewed_rows(3)
    weight = F.col("key") if weighted else None
    ranked_df = ordered.with_rank(
        create_skewed_df(either_spark, rows), ["group"], F.col("amount"), "rank", weight
    )
    rows_by_group = group_rows(rows)
    expected = [
        (
            key,
            1
            + sum(
                other[1] if weighted else 1
                for other in rows_by_group[group]
                if other[2] > amount
            ),
        )
        for group, key, amount in rows
    ]
    assert values(ranked_df, "key", "rank") == expected


def test_top_n_per_group_above_window_group_limit_threshold(strained):
    strained.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    rows = generate_skewed_rows(4)
    top_df = ordered.top_n_per_group(
        create_skewed_df(strained, rows), ["group"], [F.desc("key")], 20, "place"
    )
    assert values(top_df, "key") == sorted(
        row[1] for members in group_rows(rows).values() for row in members[-20:]
    )


def test_exact_medians_and_quartiles(either_spark):
    rows = generate_skewed_rows(5)
    result_df = quantiles.build_distribution(
        create_skewed_df(either_spark, rows), ["group"], "amount"
    ).agg(quantiles.total_weight(), quantiles.median(), quantiles.quantile(25))
    expected = {}
    for group, members in group_rows(rows).items():
        amounts = sorted(row[2] for row in members)
        expected[group] = [
            len(amounts),
            statistics.median(amounts),
            amounts[(len(amounts) - 1) // 4],
        ]
    assert {group: stats for group, *stats in result_df.collect()} == expected


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_matches_standard_join(strained, how, nulls_match):
    df = create_skewed_df(strained, generate_skewed_rows(6))
    lookup_df = strained.createDataFrame(
        [("hot", 1), (None, 2), ("a", 3), ("unused", 4)], "group string, extra int"
    )
    result_df = skew.lookup_join(df, lookup_df, ["group"], how, nulls_match)
    expected_df = (
        skew.join_groups(df, lookup_df, ["group"], how)
        if nulls_match
        else df.join(lookup_df, "group", how)
    )
    assert values(result_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_lookup_join_matches_hot_key_across_numeric_types(strained):
    df = strained.range(40).selectExpr("int(7) AS id")
    assert skew.lookup_join(df, strained.range(10), ["id"]).count() == 40


def test_lookup_table_is_broadcast_only_if_measured_size_is_small(spark, strained):
    def get_join_plan(session):
        return physical_plan(
            skew.small_lookup_join(session.range(50), session.range(20), ["id"])
        )

    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(strained)


def test_salted_join_returns_each_matching_pair_once(strained):
    left = generate_skewed_rows(7, count=60)
    right = generate_skewed_rows(8, count=40)
    right_df = create_skewed_df(strained, right).selectExpr("group", "key AS other")
    joined_df = skew.salted_join(create_skewed_df(strained, left), right_df, ["group"])
    expected = [
        (left_row[1], right_row[1])
        for left_row in left
        for right_row in right
        if left_row[0] and left_row[0] == right_row[0]
    ]
    assert values(joined_df, "key", "other") == expected


def test_greedy_selection_skips_items_over_remaining_budget(either_spark):
    rows = generate_skewed_rows(9, count=300)
    items_df = create_skewed_df(either_spark, rows).withColumn("budget", F.lit(113))
    expected = []
    for members in group_rows(rows).values():
        remaining_budget = 113
        for _, key, cost in members:
            if cost <= remaining_budget:
                remaining_budget -= cost
                expected.append(key)
    assert values(
        greedy.select_greedily_within_budgets(items_df, "group", ["key"], "amount"),
        "key",
    ) == sorted(expected)


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        union = components[src] | components[dst]
        components.update(dict.fromkeys(union, union))
    return set(components.values())


def group_nodes_by_component(pairs):
    return {
        frozenset(node for node, node_component in pairs if node_component == component)
        for _, component in pairs
    }


def test_connected_components_of_long_path_star_and_cycle(either_spark):
    nodes = random.Random(10).sample(range(1000), 110)
    edges = list(itertools.pairwise(nodes[:60])) + [
        (nodes[60], leaf) for leaf in nodes[61:100]
    ]
    edges += [
        *itertools.pairwise(nodes[100:]),
        (nodes[-1], nodes[100]),
        (nodes[5], nodes[5]),
        (nodes[1], nodes[0]),
    ]
    result_df = graphs.connected_components(
        either_spark.createDataFrame(edges, "a int, b int")
    )
    assert group_nodes_by_component(
        result_df.collect()
    ) == reference_connected_components(nodes, edges)


def test_find_roots_handles_chains_branches_and_cycles(either_spark):
    parents = (
        {node: node - 1 for node in range(1, 37)}
        | dict.fromkeys(range(50, 80), 3)
        | {90: 91, 91: 90, 92: 91}
    )
    roots_df = graphs.find_roots(
        either_spark.createDataFrame(parents.items(), "node int, parent int")
    )
    expected = [
        (node, 0, node if node < 50 else 4) if node < 90 else (node, None, None)
        for node in parents
    ]
    assert values(roots_df, "node", "origin", "depth") == expected


def test_aggregate_subtrees_counts_each_descendant_once_despite_cycles(spark):
    parents = {node: node - 1 for node in range(1, 12)} | {
        20: 3,
        21: 3,
        30: 30,
        31: None,
    }
    parents |= {90: 91, 91: 92, 92: 90, 93: 91, 94: 93, 70: 71, 71: 70}
    subtrees = {node: set() for node in [0, *parents]}
    for node in parents:
        ancestor = node
        while ancestor is not None and node not in subtrees[ancestor]:
            subtrees[ancestor].add(node)
            ancestor = parents.get(ancestor)
    nodes_df = spark.createDataFrame(
        parents.items(), "node int, parent int"
    ).withColumn("value", -F.col("node"))
    expected = sorted(
        (node, len(subtree), -max(subtree)) for node, subtree in subtrees.items()
    )
    assert (
        values(graphs.aggregate_subtrees(nodes_df), "node", "count", "least")
        == expected
    )


def test_find_roots_terminates_on_cycle_too_large_for_one_task(strained):
    cycle_df = strained.range(20).selectExpr("id", "(id + 1) % 20")
    assert values(graphs.find_roots(cycle_df), "node", "origin") == [
        (node, None) for node in range(20)
    ]


@pytest.mark.parametrize("radius", [0, 5, 13])
def test_proximity_clusters_match_brute_force(spark, radius):
    rng = random.Random(radius)
    extent = 9 * radius + 4
    points = [
        (rng.randint(-extent, extent), rng.randint(-extent, extent)) for _ in range(300)
    ]
    edges = [
        (i, j)
        for (i, (x, y)), (j, (u, v)) in itertools.combinations(enumerate(points), 2)
        if (x - u) ** 2 + (y - v) ** 2 <= radius**2
    ]
    points_df = spark.createDataFrame(
        [(i, *point) for i, point in enumerate(points)], "key int, x long, y long"
    )
    result_df = proximity.with_proximity_cluster(points_df, radius)
    assert group_nodes_by_component(
        values(result_df, "key", "component")
    ) == reference_connected_components(range(len(points)), edges)
