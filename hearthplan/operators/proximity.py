"""Proximity clustering of 2D points, using a grid index to avoid an all-pairs comparison."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.operators.graphs import with_component
from hearthplan.operators.skew import lookup_join
from hearthplan.sources.scratch import materialize

_CELL_KEYS = ["cell_x", "cell_y"]


def with_proximity_cluster(points: DataFrame, radius: int) -> DataFrame:
    """Add each point's connected ``component``, where points at most ``radius`` apart are connected.

    ``points`` must have integer coordinates ``x`` and ``y`` and is scanned more than once. Grid cells
    are sized so that all points in a cell are within ``radius`` of each other. Each cell is therefore
    a single graph node regardless of its point count, and only edges between nearby cells need checking.
    """
    cell_size = math.isqrt(radius * radius // 2) + 1
    cell_origin = {
        f"cell_{axis}": F.expr(f"{axis} - pmod({axis}, {cell_size})") for axis in "xy"
    }
    indexed_points = points.withColumns(cell_origin)
    cells = materialize(_compute_cell_boundaries(indexed_points))
    clusters = with_component(
        cells.select("cell", *_CELL_KEYS),
        "cell",
        _find_connected_cell_pairs(cells, cell_size, radius),
    )
    return lookup_join(indexed_points, clusters.drop("cell"), _CELL_KEYS).drop(
        *_CELL_KEYS
    )


def _compute_cell_boundaries(indexed_points: DataFrame) -> DataFrame:
    """Compute each cell's bounding box and outline (the two endpoints of each of its rows and columns).

    A cell's nearest point to any outside point lies on its outline. The outline has at most four
    points per unit of cell size, regardless of how many points the cell contains.
    """
    point = F.struct("x", "y")
    scanlines = F.inline(
        F.expr(
            "array(struct('row' AS axis, y AS line), struct('column' AS axis, x AS line))"
        )
    )
    endpoints = (
        indexed_points.select(*_CELL_KEYS, "x", "y", scanlines)
        .groupBy(*_CELL_KEYS, "axis", "line")
        .agg(
            F.expr(
                "array(struct(min(x) AS x, min(y) AS y), struct(max(x) AS x, max(y) AS y)) AS ends"
            )
        )
        .select(*_CELL_KEYS, F.inline("ends"))
    )
    return endpoints.groupBy(*_CELL_KEYS).agg(
        F.concat_ws(" ", *_CELL_KEYS).alias("cell"),
        F.collect_set(point).alias("outline"),
        F.expr(
            "struct(min(x) AS west, max(x) AS east, min(y) AS south, max(y) AS north) AS box"
        ),
    )


def _find_connected_cell_pairs(
    cells: DataFrame, cell_size: int, radius: int
) -> DataFrame:
    """Return the cell pairs where a point in one is within ``radius`` of a point in the other."""

    def min_axis_distance(offset: int) -> int:
        return max(0, (abs(offset) - 1) * cell_size + 1)

    offsets = range(-(radius // cell_size) - 1, radius // cell_size + 2)
    nearby_cells_sql = ", ".join(
        f"struct(cell_x + {dx * cell_size} AS cell_x, cell_y + {dy * cell_size} AS cell_y)"
        for dx in offsets
        for dy in offsets
        if (dx, dy) > (0, 0)
        and min_axis_distance(dx) ** 2 + min_axis_distance(dy) ** 2
        <= max(1, radius) ** 2
    )
    probes = cells.selectExpr(
        "cell AS near", "outline AS near_outline", f"inline(array({nearby_cells_sql}))"
    )

    def within_radius_sql(dx: str, dy: str) -> str:
        return f"{dx} * {dx} + {dy} * {dy} <= {radius * radius}"

    box_within_radius = within_radius_sql(
        "greatest(box.west - p.x, p.x - box.east, 0)",
        "greatest(box.south - p.y, p.y - box.north, 0)",
    )
    point_within_radius = within_radius_sql("(p.x - q.x)", "(p.y - q.y)")
    is_connected = f"exists(near_outline, p -> {box_within_radius} AND exists(outline, q -> {point_within_radius}))"
    return probes.join(cells, _CELL_KEYS).filter(is_connected).select("near", "cell")
