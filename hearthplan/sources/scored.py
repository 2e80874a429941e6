"""Sources of scored dwellings for reports: a view, the reporting copy, or the typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthplan.policy import Assumptions
from hearthplan.sources import catalog
from hearthplan.sources.reporting_copy import ReportingCopy
from hearthplan.sources.tables import (
    TYPED_TABLE,
    DataDir,
    resolve_input_source,
    read_table,
    table_path,
)
from hearthplan.sources.warehouse import Warehouse


def publish_view(
    spark: SparkSession,
    data_dir: DataDir,
    view: str,
    assumptions: Assumptions,
    permanent: bool,
) -> DataFrame:
    """Create the scored view over the typed table that ``data_dir`` resolves to.

    A permanent view is stored in the catalog or, for a warehouse table, in that warehouse.
    """
    source = resolve_input_source(data_dir)
    if source.table or not source.warehouse:
        table = source.table or ("parquet", table_path(source, TYPED_TABLE))
        return catalog.publish_priority_view(spark, table, view, assumptions, permanent)
    read_table(spark, source, TYPED_TABLE).createOrReplaceTempView(
        catalog.get_source_view_name(view)
    )
    if permanent:
        catalog.save_priority_view(Warehouse(spark, source.warehouse), assumptions)
    return catalog.publish_priority_view(
        spark, catalog.get_source_view_name(view), view, assumptions
    )


def read_scored(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions,
    departments: Sequence[str] = (),
) -> DataFrame:
    """Read the configured reporting copy or view, or else score the typed table using ``assumptions``.

    No view is redefined. ``departments``, if given, only prunes partitions of the reporting copy.
    """
    source = resolve_input_source(data_dir)
    if source.copy:
        return ReportingCopy(Warehouse(spark, source.copy)).read(departments)
    if source.view and spark.catalog.tableExists(source.view):
        return spark.table(source.view)
    if source.view:
        assumptions = source.warehouse and catalog.load_saved_assumptions(
            Warehouse(spark, source.warehouse)
        )
        if not assumptions:
            raise LookupError(
                f"The view {source.view!r} is neither in the catalog nor saved in a warehouse"
            )
    return catalog.build_priority_df(
        read_table(spark, source, TYPED_TABLE), assumptions
    )
