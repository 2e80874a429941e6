"""Aggregate scored dwellings for the dashboard's KPI cards, bar chart, priority table and map."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.functions.figures import (
    TOTALS,
    kpi_aggregates,
    merge_kpi_aggregates,
    partial_kpi_aggregates,
)
from hearthplan.functions.numbers import fraction_sort_key, round_half_up
from hearthplan.operators.ordered import with_rank
from hearthplan.schema import (
    COMMUNE,
    DEPARTMENT,
    DWELLING_COUNT,
    LABEL,
    MEAN_SCORE,
    POSTCODE,
    SCORE,
    TOTAL_COST,
    TOTAL_RENT,
)
from hearthplan.sources.scratch import materialize
from hearthplan.sources.warehouse import Warehouse

TABLE_KEYS = [COMMUNE, POSTCODE, LABEL]
VISUALS = {"bars": [DEPARTMENT, LABEL], "table": TABLE_KEYS, "map": [POSTCODE, LABEL]}

_TABLE_COLUMNS = [*TABLE_KEYS, MEAN_SCORE, TOTAL_COST, TOTAL_RENT]


@dataclass(frozen=True)
class FilterSelection:
    """Values selected in the dashboard's two filters. An empty filter matches all rows."""

    labels: Sequence[str] = ()
    departments: Sequence[str] = ()


NO_FILTERS = FilterSelection()


def apply_filters(scored: DataFrame, selection: FilterSelection) -> DataFrame:
    for column, selected_values in (
        (LABEL, selection.labels),
        (DEPARTMENT, selection.departments),
    ):
        if selected_values:
            scored = scored.filter(F.col(column).isin(*selected_values))
    return scored


def aggregate_kpis(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute the five KPIs per group, or over all rows if no keys are given."""
    return scored.groupBy(*keys).agg(*kpi_aggregates())


def count_dwellings_by(certificates: DataFrame, *keys: str) -> DataFrame:
    """Count certificates per group. Ids are never null, so ``count(*)`` is used to avoid reading that wide column."""
    return certificates.groupBy(*keys).agg(F.count("*").alias(DWELLING_COUNT))


def priority_table(scored: DataFrame) -> DataFrame:
    """Return the mean score, renovation budget and preserved rent by municipality, postcode and label."""
    return aggregate_kpis(scored, *TABLE_KEYS).select(*_TABLE_COLUMNS)


def priority_table_by_gain(scored: DataFrame) -> DataFrame:
    """Return the priority table sorted by descending preserved rent, as shown on the dashboard."""
    return _with_gain_rank(materialize(priority_table(scored))).orderBy(
        *_display_order("gain_rank")
    )


def priority_table_by_score(scored: DataFrame) -> DataFrame:
    """Return the priority table sorted by descending mean score, including each row's rank by preserved rent."""
    table = scored.groupBy(*TABLE_KEYS).agg(
        *kpi_aggregates(),
        F.sum(F.rint(F.col(SCORE) * 10_000)).alias("points"),
        F.nullif(F.count(SCORE), F.lit(0)).alias("n_scores"),
    )
    table = materialize(
        table.select(
            *_TABLE_COLUMNS, fraction_sort_key("points", "n_scores").alias("exact_mean")
        )
    )
    ranked = _with_gain_rank(with_rank(table, [], F.col("exact_mean"), "score_rank"))
    return ranked.drop("exact_mean").orderBy(*_display_order("score_rank"))


def _with_gain_rank(table: DataFrame) -> DataFrame:
    return with_rank(table, [], round_half_up(TOTAL_RENT, 2), "gain_rank")


def _display_order(rank_col: str) -> list[Column]:
    return [F.asc(rank_col), *[F.asc_nulls_last(key) for key in TABLE_KEYS]]


def _aggregate_kpis_by_level(
    scored: DataFrame, keys: list[str], levels: dict[str, list[str]], total_level: str
) -> DataFrame:
    """Compute KPIs for each named grouping set and the grand total, identified by a ``level`` column.

    The input is scanned once and pre-aggregated at the finest grain, so only the partial aggregates
    are expanded for each grouping set.
    """
    partial_kpis = scored.groupBy(*keys).agg(*partial_kpi_aggregates())

    def grouping_id(group_keys: list[str]) -> int:
        return sum(
            2**bit for bit, key in enumerate(reversed(keys)) if key not in group_keys
        )

    level = F.coalesce(
        *[
            F.when(F.grouping_id() == grouping_id(group_keys), name)
            for name, group_keys in levels.items()
        ]
    )
    subtotals = partial_kpis.groupingSets(list(levels.values()), *keys).agg(
        level.alias("level"), *merge_kpi_aggregates()
    )
    grand_total = partial_kpis.agg(
        F.lit(total_level).alias("level"), *merge_kpi_aggregates()
    )
    return subtotals.unionByName(grand_total, allowMissingColumns=True)


def build_visuals(scored: DataFrame) -> DataFrame:
    """Compute the KPIs for all four visuals, identified by a ``visual`` column."""
    kpis = _aggregate_kpis_by_level(
        scored, [DEPARTMENT, COMMUNE, POSTCODE, LABEL], VISUALS, "cards"
    )
    return kpis.select(F.col("level").alias("visual"), "*").drop("level")


def refresh(scored: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write one Parquet partition per visual and return the rows. A single write keeps the visuals consistent."""
    warehouse.table("dashboard").replace(build_visuals(scored), partition_by=["visual"])
    return read_visuals(warehouse)


def dashboard_exists(warehouse: Warehouse) -> bool:
    return warehouse.table("dashboard").exists()


def read_visuals(warehouse: Warehouse) -> DataFrame:
    """Read all rows written by the last :func:`refresh`."""
    df = warehouse.table("dashboard").read()
    return df.select("visual", *df.drop("visual").columns)


def read_visual(warehouse: Warehouse, visual: str) -> DataFrame:
    """Read the rows written by the last :func:`refresh` for one visual: 'cards', 'bars', 'table' or 'map'."""
    keys = [] if visual == "cards" else VISUALS[visual]
    df = warehouse.table("dashboard").read().filter(F.col("visual") == visual)
    return df.select(*keys, DWELLING_COUNT, *TOTALS.values(), MEAN_SCORE)


def build_slicer_cube(scored: DataFrame) -> DataFrame:
    """Build a KPI cube over label and department, with each filter either set to a single value or unset."""
    levels = {"both": [LABEL, DEPARTMENT], "label": [LABEL], "department": [DEPARTMENT]}
    kpis = _aggregate_kpis_by_level(scored, [LABEL, DEPARTMENT], levels, "neither")
    return kpis.selectExpr(
        "level IN ('department', 'neither') AS all_labels",
        "level IN ('label', 'neither') AS all_departments",
        "*",
    ).drop("level")
