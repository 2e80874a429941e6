"""Dashboard jobs, filtered by the labels and departments in ``selection``.

Jobs score the typed table using ``assumptions``, unless their inputs specify a view or a reporting copy.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthplan.analysis import dashboard, geography
from hearthplan.analysis.dashboard import NO_FILTERS, FilterSelection
from hearthplan.loading import reloads
from hearthplan.plans.scoring import AMBITIOUS
from hearthplan.policy import PARIS_REGION, DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import (
    DEPARTMENT,
    DWELLING_COUNT,
    LABEL,
    MEAN_SCORE,
    POSTCODE,
    TOTAL_COST,
    TOTAL_RENT,
    TOTAL_SAVING,
)
from hearthplan.sources.catalog import PRIORITY_VIEW
from hearthplan.sources.scored import read_scored
from hearthplan.sources.tables import DataDir, read_table
from hearthplan.sources.warehouse import Warehouse

BANNED_NOW = FilterSelection(labels=("G",))
INNER_DEPARTMENTS = FilterSelection(departments=("75", "92", "93"))
BANNED_IN_INNER_DEPARTMENTS = FilterSelection(
    BANNED_NOW.labels, INNER_DEPARTMENTS.departments
)
POOR_IN_PARIS_REGION = FilterSelection(PARIS_REGION.labels, PARIS_REGION.departments)


def _read_filtered_scores(
    spark: SparkSession,
    data_dir: DataDir,
    selection: FilterSelection,
    assumptions: Assumptions,
) -> DataFrame:
    return dashboard.apply_filters(
        read_scored(spark, data_dir, assumptions, selection.departments), selection
    )


def refresh_dashboard(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the data for the KPI cards, bar chart, priority table and map in a single scan.

    The ``visual`` column identifies each row's visual. Every row has all five KPIs, with nulls in the
    grouping columns that its visual does not use.
    """
    return dashboard.refresh(
        read_scored(spark, data_dir, assumptions), Warehouse(spark, output_dir)
    )


def reload_to_dashboard(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = AMBITIOUS,
    selection: FilterSelection = POOR_IN_PARIS_REGION,
    view: str = PRIORITY_VIEW,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge a new import, rescore with new assumptions, and return the dashboard data at each stage.

    ``stage`` is 'initial', 'merged' or 'rescored'. After each stage, the view is materialised as a reporting
    copy and the four visuals are computed from that copy alone. The table, view definition and copy persist
    in ``output_dir`` for the next run.
    """
    certificates_df, staging_df = (
        read_table(spark, data_dir, name) for name in ("dpe_final", "dpe_staging")
    )
    return reloads.reload(
        staging_df,
        Warehouse.starting_from(certificates_df, output_dir),
        assumptions,
        selection,
        view,
    )


def slice_by_label(
    spark: SparkSession,
    data_dir: DataDir,
    selection: FilterSelection = BANNED_NOW,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the scored dwellings that match the label filter."""
    return _read_filtered_scores(spark, data_dir, selection, assumptions)


def slice_by_department(
    spark: SparkSession,
    data_dir: DataDir,
    selection: FilterSelection = INNER_DEPARTMENTS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the scored dwellings that match the department filter."""
    return _read_filtered_scores(spark, data_dir, selection, assumptions)


def kpi_dwelling_count(
    spark: SparkSession, data_dir: DataDir, selection: FilterSelection = NO_FILTERS
) -> DataFrame:
    """Return the KPI for the number of dwellings to renovate."""
    return dashboard.aggregate_kpis(
        _read_filtered_scores(spark, data_dir, selection, DEFAULT_ASSUMPTIONS)
    ).select(DWELLING_COUNT)


def kpi_total_budget(
    spark: SparkSession,
    data_dir: DataDir,
    selection: FilterSelection = NO_FILTERS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the KPI for the total estimated renovation cost."""
    return dashboard.aggregate_kpis(
        _read_filtered_scores(spark, data_dir, selection, assumptions)
    ).select(TOTAL_COST)


def kpi_rental_gain(
    spark: SparkSession,
    data_dir: DataDir,
    selection: FilterSelection = NO_FILTERS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the KPI for the annual rent preserved by renovating."""
    return dashboard.aggregate_kpis(
        _read_filtered_scores(spark, data_dir, selection, assumptions)
    ).select(TOTAL_RENT)


def kpi_energy_gain(
    spark: SparkSession,
    data_dir: DataDir,
    selection: FilterSelection = NO_FILTERS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the KPI for the annual value of energy savings."""
    return dashboard.aggregate_kpis(
        _read_filtered_scores(spark, data_dir, selection, assumptions)
    ).select(TOTAL_SAVING)


def kpi_mean_score(
    spark: SparkSession,
    data_dir: DataDir,
    selection: FilterSelection = NO_FILTERS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the KPI for the mean priority score."""
    return dashboard.aggregate_kpis(
        _read_filtered_scores(spark, data_dir, selection, assumptions)
    ).select(MEAN_SCORE)


def slicer_kpi_cube(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Precompute the five KPIs so that changing a filter does not require a scan.

    Returns one row per label, per department and per (label, department) pair, plus a grand total. Two
    grouping flags distinguish an inactive filter from a null label or department.
    """
    return dashboard.build_slicer_cube(
        _read_filtered_scores(spark, data_dir, NO_FILTERS, assumptions)
    )


def count_by_department_label(
    spark: SparkSession, data_dir: DataDir, selection: FilterSelection = NO_FILTERS
) -> DataFrame:
    """Count scored dwellings by department and label for the bar chart."""
    return dashboard.count_dwellings_by(
        _read_filtered_scores(spark, data_dir, selection, DEFAULT_ASSUMPTIONS),
        DEPARTMENT,
        LABEL,
    )


def count_by_postcode_label(
    spark: SparkSession, data_dir: DataDir, selection: FilterSelection = NO_FILTERS
) -> DataFrame:
    """Count scored dwellings by postcode and label to size the map bubbles."""
    return dashboard.count_dwellings_by(
        _read_filtered_scores(spark, data_dir, selection, DEFAULT_ASSUMPTIONS),
        POSTCODE,
        LABEL,
    )


def postcode_map_bubbles(
    spark: SparkSession, data_dir: DataDir, selection: FilterSelection = NO_FILTERS
) -> DataFrame:
    """Return scored dwelling counts by postcode and label, with coordinates for the map bubbles.

    A postcode's position is the mean of its municipalities' centres in the commune register. Postcodes that
    cannot be geocoded are kept with null coordinates.
    """
    communes_df = read_table(spark, data_dir, "communes")
    return geography.build_map_bubbles(
        _read_filtered_scores(spark, data_dir, selection, DEFAULT_ASSUMPTIONS),
        communes_df,
    )


def priority_table(
    spark: SparkSession,
    data_dir: DataDir,
    selection: FilterSelection = NO_FILTERS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the mean score, budget and preserved rent by municipality, postcode and label, unsorted."""
    return dashboard.priority_table(
        _read_filtered_scores(spark, data_dir, selection, assumptions)
    )


def priority_table_by_gain(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the unfiltered priority table, sorted by preserved rent descending."""
    return sliced_priority_table(spark, data_dir, NO_FILTERS, assumptions)


def sliced_priority_table(
    spark: SparkSession,
    data_dir: DataDir,
    selection: FilterSelection = BANNED_IN_INNER_DEPARTMENTS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the priority table filtered by ``selection``, sorted by preserved rent descending.

    There is one row per municipality, postcode and label. Rents that are equal to the cent share a rank.
    """
    return dashboard.priority_table_by_gain(
        _read_filtered_scores(spark, data_dir, selection, assumptions)
    )


def priority_table_by_score(
    spark: SparkSession,
    data_dir: DataDir,
    selection: FilterSelection = NO_FILTERS,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the priority table ranked by mean score, along with each row's rank by preserved rent.

    The score rank shows where return on investment is highest; the rent rank shows where the most rent is
    at risk. Mean scores are compared exactly.
    """
    return dashboard.priority_table_by_score(
        _read_filtered_scores(spark, data_dir, selection, assumptions)
    )
