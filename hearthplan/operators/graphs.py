"""Distributed graph algorithms that run in a logarithmic number of iterations."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.operators.skew import lookup_join
from hearthplan.session import TASK_EDGES, get_tuning_setting
from hearthplan.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected to another node in the two-column ``edge_list``.

    Each component is identified by one of its nodes. The graph is shrunk by randomised contraction
    (Bögeholz, Brand and Todor, 2020): each node merges into the lowest-hashing node among itself and its
    neighbours, which removes a constant fraction of the nodes per iteration, even on paths. Once the
    edge count is within ``spark.hearthplan.taskEdges``, the remaining graph is solved in a single task.
    """
    max_task_edges = get_tuning_setting(edge_list.sparkSession, TASK_EDGES)
    edges = _deduplicate_edges(edge_list.toDF("a", "b"))
    mappings = []
    while edges.count() > max_task_edges:
        mapping = materialize(_build_contraction_mapping(edges, salt=len(mappings)))
        mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel_endpoint(
                materialize(_relabel_endpoint(edges, "a", mapping)), "b", mapping
            )
        )

    components = materialize(_compute_components_locally(edges))
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("merged", "component"), ["merged"], "left"
        )
        components = materialize(
            joined.select("node", F.coalesce("component", "merged").alias("component"))
        )
    return components


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` to a DataFrame with one row per node. An isolated node is its own component."""
    joined = df.join(
        connected_components(edges).toDF(node_col, "component"), node_col, "left"
    )
    return joined.withColumn("component", F.coalesce("component", node_col))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _build_contraction_mapping(edges: DataFrame, salt: int) -> DataFrame:
    def priority(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(salt), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(priority("a"), priority("b")),
    )
    return (
        candidates.toDF("node", "offer")
        .groupBy("node")
        .agg(F.min("offer")["node"].alias("merged"))
    )


def _relabel_endpoint(edges: DataFrame, endpoint: str, mapping: DataFrame) -> DataFrame:
    return (
        lookup_join(edges, mapping.toDF(endpoint, "merged"), [endpoint])
        .withColumn(endpoint, F.col("merged"))
        .drop("merged")
    )


def _compute_components_locally(edges: DataFrame) -> DataFrame:
    def union_find(batches):
        frames = list(batches)
        if not frames:
            return
        endpoint_codes, nodes = pd.factorize(
            pd.concat([frame[endpoint] for endpoint in "ab" for frame in frames])
        )
        a, b = np.split(endpoint_codes, 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    return edges.coalesce(1).mapInPandas(
        union_find, edges.toDF("node", "component").schema
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return (node, origin, depth) given (node, parent) ``edges`` with one parent per node.

    The origin is the root ancestor. Origin and depth are null for nodes that are on a cycle or lead
    into one. Pointer jumping doubles the distance covered in each iteration, so when an iteration resolves
    no nodes, only those remain. Once the unresolved node count is within ``spark.hearthplan.taskEdges``,
    the remaining iterations run in a single task. ``edges`` is scanned more than once.
    """
    max_task_edges = get_tuning_setting(edges.sparkSession, TASK_EDGES)
    active = edges.toDF("node", "origin").withColumns(
        {"depth": F.lit(1).cast("long"), "done": F.lit(False)}
    )
    resolved: list[DataFrame] = []
    n_active, prev_n_active = active.count(), None
    while n_active > max_task_edges and n_active != prev_n_active:
        advanced = materialize(_jump_pointers(active, resolved))
        resolved.append(advanced.where("done"))
        active = advanced.where("NOT done")
        n_active, prev_n_active = active.count(), n_active
    if 0 < n_active <= max_task_edges:
        active = _jump_pointers(materialize(_compress_active_paths(active)), resolved)
    remaining = active.withColumns(
        {name: F.when(F.col("done"), F.col(name)) for name in ("origin", "depth")}
    )
    return reduce(DataFrame.union, resolved, remaining).drop("done")


def _jump_pointers(active: DataFrame, resolved: list[DataFrame]) -> DataFrame:
    """Run one pointer-jumping step, replacing each active node's pointer with that of the ancestor it points to."""
    pointers = reduce(DataFrame.union, resolved, active).toDF(
        "origin", "further", "extra", "ends"
    )
    return lookup_join(active, pointers, ["origin"], "left").selectExpr(
        "node",
        "coalesce(further, origin) AS origin",
        "depth + coalesce(extra, 0) AS depth",
        "coalesce(ends, true) AS done",
    )


def _compress_active_paths(active: DataFrame) -> DataFrame:
    """Advance each node's pointer to its first ancestor outside the active set, if there is one."""

    def compress_paths(batches):
        nodes = pd.concat(batches, ignore_index=True)
        origin = nodes["origin"].to_numpy(copy=True)
        depth = nodes["depth"].to_numpy(copy=True)
        pointers = pd.Index(nodes["node"]).get_indexer(origin)
        for _ in range(len(nodes).bit_length()):
            pending = np.flatnonzero(pointers >= 0)
            ancestors = pointers[pending]
            origin[pending], depth[pending], pointers[pending] = (
                origin[ancestors],
                depth[pending] + depth[ancestors],
                pointers[ancestors],
            )
        yield nodes.assign(origin=origin, depth=depth)

    return active.repartition(1).mapInPandas(compress_paths, active.schema)


def aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Return each subtree's size and minimum value as (node, count, least), given rows of (node, parent, value).

    A parent need not have its own row. In each iteration, a node sends its partial aggregates to the ancestor it
    points to, then doubles its pointer distance. Once the receiver count stops falling, all receivers are on cycles,
    and the nodes of a cycle share the aggregate of everything leading into it. ``nodes`` is scanned more than once.
    """
    nodes = nodes.toDF("node", "ahead", "value").withColumn(
        "ahead", F.nullif("ahead", "node")
    )
    aggregates = [F.sum("count").alias("count"), F.min("least").alias("least")]
    initial_state = {"count": F.lit(1).cast("long"), "least": F.col("value")}
    partials = [nodes.withColumns(initial_state).select("node", *initial_state)]
    active = nodes.dropna(subset="ahead").withColumns(initial_state)
    n_receivers = None
    while True:
        messages = materialize(
            active.groupBy(F.col("ahead").alias("node")).agg(*aggregates)
        )
        n_receivers, prev_n_receivers = messages.count(), n_receivers
        if n_receivers in (0, prev_n_receivers):
            break
        partials.append(messages)
        active = materialize(
            lookup_join(
                active,
                active.select("node", "ahead").toDF("ahead", "further"),
                ["ahead"],
            )
            .join(messages.toDF("node", "more", "lesser"), "node", "left")
            .selectExpr(
                "node",
                "further",
                "value",
                "count + zeroifnull(more)",
                "least(least, lesser)",
            )
            .toDF(*active.columns)
        )
    subtree_stats = reduce(DataFrame.union, partials).groupBy("node").agg(*aggregates)
    if not n_receivers:
        return subtree_stats

    cycle_edges = nodes.join(messages, "node", "semi").select("node", "ahead")
    cycles = connected_components(cycle_edges)
    by_cycle = lookup_join(
        active.withColumns(initial_state), cycles.toDF("ahead", "component"), ["ahead"]
    ).groupBy("component")
    return subtree_stats.join(cycles, "node", "anti").union(
        lookup_join(cycles, by_cycle.agg(*aggregates), ["component"]).drop("component")
    )
