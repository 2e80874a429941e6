"""Jobs that score and rank dwellings and publish the results, under one or more sets of assumptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthplan.analysis import dashboard, priorities, ranking, scenarios
from hearthplan.functions import scoring
from hearthplan.policy import DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import AREA, CONSUMPTION, DEPARTMENT, ID, LABEL
from hearthplan.sources import catalog
from hearthplan.sources.reporting_copy import ReportingCopy
from hearthplan.sources.scored import publish_view, read_scored
from hearthplan.sources.tables import DataDir, read_table, read_tables
from hearthplan.sources.warehouse import Warehouse

# What-if scenario: cheaper but deeper renovations, higher rents, cheaper energy and a higher urgency bonus for G.
AMBITIOUS = Assumptions(
    cost_g=700, cost_f=450, rent=20, target_conso=110, price=0.2, bonus_g=2
)


def filter_scorable(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the scorable certificates: those with a positive area and non-null consumption."""
    return priorities.scorable(read_table(spark, data_dir, "dpe_final"))


def project_reporting_columns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Select the seven certificate columns exposed to reporting."""
    return priorities.select_reporting_columns(read_table(spark, data_dir, "dpe_final"))


def renovation_cost(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each scorable dwelling's estimated renovation cost, with its label and area."""
    return filter_scorable(spark, data_dir).select(
        ID, LABEL, AREA, scoring.renovation_cost(assumptions)
    )


def rental_gain(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each scorable dwelling's preserved annual rent, with its area."""
    return filter_scorable(spark, data_dir).select(
        ID, AREA, scoring.rental_gain(assumptions)
    )


def energy_gain(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each scorable dwelling's annual energy savings, with its area and consumption."""
    return filter_scorable(spark, data_dir).select(
        ID, AREA, CONSUMPTION, scoring.energy_gain(assumptions)
    )


def urgency_bonus(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each scorable dwelling's urgency weight, with its label."""
    return filter_scorable(spark, data_dir).select(
        ID, LABEL, scoring.urgency_bonus(assumptions)
    )


def priority_score(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each scorable dwelling's priority score, with its label and consumption."""
    return filter_scorable(spark, data_dir).select(
        ID, LABEL, CONSUMPTION, scoring.priority_score(assumptions)
    )


def publish_priority_view(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    view: str = catalog.PRIORITY_VIEW,
    permanent: bool = False,
) -> DataFrame:
    """Publish a SQL view of each dwelling's renovation cost, gains and priority score.

    The view covers certificates with a positive area and non-null consumption, and rereads the table on
    every query. A ``permanent`` view persists across sessions, either in the catalog or in the warehouse
    that holds its source table.
    """
    return publish_view(spark, data_dir, view, assumptions, permanent)


def rescore_with_assumptions(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = AMBITIOUS,
    view: str = catalog.PRIORITY_VIEW,
    permanent: bool = False,
) -> DataFrame:
    """Redefine the view with different assumptions, without modifying the typed table."""
    return publish_view(spark, data_dir, view, assumptions, permanent)


def snapshot_priority_view(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a snapshot of the view, partitioned by department, for a dashboard to import.

    Returns per-department KPIs computed from the written files, for validating the import.
    """
    reporting_copy = ReportingCopy(Warehouse(spark, output_dir))
    reporting_copy.replace(read_scored(spark, data_dir, assumptions))
    return dashboard.aggregate_kpis(reporting_copy.read(), DEPARTMENT)


def rank_dwellings(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Rank dwellings by priority score, overall and within each department.

    Ties share a rank. ``share_below`` is the fraction of scored dwellings with a strictly lower score.
    """
    return ranking.rank_dwellings(
        priorities.scored(read_table(spark, data_dir, "dpe_final"), assumptions)
    )


def top_dwellings_per_commune(
    spark: SparkSession,
    data_dir: DataDir,
    size: int = 10,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the top ``size`` F and G dwellings by score in each municipality.

    Ties are broken by id. Municipalities with the same name in different departments are ranked separately.
    """
    return ranking.build_shortlists(
        read_table(spark, data_dir, "dpe_final"), size, assumptions
    )


def urgency_bonus_inversions(
    spark: SparkSession, data_dir: DataDir, bonuses_pct: Sequence[int] = (100, 150, 200)
) -> DataFrame:
    """Count rank inversions to check whether each urgency bonus ranks G dwellings above F dwellings.

    Per bonus and department, counts the (F, G) pairs in which F has a strictly higher score, and the G
    dwellings outranked by at least one F.
    """
    return ranking.count_bonus_inversions(
        read_table(spark, data_dir, "dpe_final"), bonuses_pct
    )


def scenario_kpis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure the sensitivity of the dashboard KPIs to their assumptions.

    Returns the five KPIs per department for every stored scenario. Null scenario parameters fall back to
    their defaults, and zero-cost renovations have a null score.
    """
    return scenarios.scenario_figures(
        *read_tables(spark, data_dir, "dpe_final", "assumption_sets")
    )


def scenario_rank_stability(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how stable each dwelling's priority rank is across the stored scenarios.

    Returns each F and G dwelling's best and worst rank, and the number of scenarios in which it ranks in
    the top decile.
    """
    return scenarios.rank_stability(
        *read_tables(spark, data_dir, "dpe_final", "assumption_sets")
    )
