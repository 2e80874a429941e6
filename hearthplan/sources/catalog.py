"""Register the typed table and the scored view in the catalog, for SQL users and dashboard tools."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthplan.functions.scoring import SCORABLE_PREDICATE, build_metric_expressions
from hearthplan.policy import DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import METRIC_COLUMNS, ID, REPORTING_COLUMNS, TYPED_SCHEMA
from hearthplan.session import get_shuffle_partitions
from hearthplan.sources import filesystem
from hearthplan.sources.warehouse import Warehouse, empty_table

CERTIFICATES_VIEW = "loaded_certificates"
PRIORITY_VIEW = "renovation_priorities"

# A dot-separated identifier or a tuple of its parts. ("parquet", path) refers directly to the files at a path.
TableName = str | tuple[str, ...]


def _quote_identifier(name: TableName) -> str:
    parts = name.split(".") if isinstance(name, str) else name
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_typed_table(
    spark: SparkSession, name: str, path: str, num_buckets: int | None = None
) -> DataFrame:
    """Create the empty certificate table at ``path``. Fails if the table or the path already exists.

    The table is bucketed by ID, with one bucket per shuffle partition by default. Bucketing substitutes
    for a key index: checking new IDs against the table does not shuffle it.
    """
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    spark.sql(
        f"CREATE TABLE {_quote_identifier(name)} ({TYPED_SCHEMA.toDDL()}) USING parquet"
        f" CLUSTERED BY ({ID}) INTO {num_buckets or get_shuffle_partitions(spark)} BUCKETS LOCATION {{path}}",
        path=filesystem.to_absolute_path(spark, path),
    )
    empty_table(spark, TYPED_SCHEMA).write.insertInto(_quote_identifier(name))
    return spark.table(_quote_identifier(name))


def append_to_table(df: DataFrame, name: str) -> None:
    """Append typed rows. For a bucketed table, repartition first to write one file per bucket."""
    metadata_rows = df.sparkSession.sql(
        f"DESCRIBE EXTENDED {_quote_identifier(name)}"
    ).collect()
    num_buckets = {row.col_name: row.data_type for row in metadata_rows}.get(
        "Num Buckets"
    )
    output_df = df.repartition(int(num_buckets), ID) if num_buckets else df
    output_df.write.insertInto(_quote_identifier(name))


def publish_priority_view(
    spark: SparkSession,
    table: TableName,
    view: str = PRIORITY_VIEW,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    permanent: bool = False,
) -> DataFrame:
    """Create or replace the scored view over the named typed table, and return it.

    The view is not materialized: it reflects changes to the table, and new assumptions take effect
    without rewriting data. It exposes only the reporting columns, so it is the only object that a
    dashboard account needs to read. A permanent view requires a permanent table.
    """
    view_type = "VIEW" if permanent else "TEMPORARY VIEW"
    columns = ", ".join(_view_columns(assumptions))
    spark.sql(
        f"CREATE OR REPLACE {view_type} {_quote_identifier(view)} AS SELECT {columns} FROM {_quote_identifier(table)} WHERE {SCORABLE_PREDICATE}"
    )
    if permanent:
        # A temporary view with the same name would shadow the permanent one.
        spark.catalog.dropTempView(view)
    return spark.table(_quote_identifier(view))


def build_priority_df(
    certificates: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Apply the scored view's query to ``certificates`` without changing the published view."""
    return certificates.filter(SCORABLE_PREDICATE).selectExpr(
        *_view_columns(assumptions)
    )


def _view_columns(assumptions: Assumptions) -> list[str]:
    metric_exprs = build_metric_expressions(assumptions)
    return [
        *REPORTING_COLUMNS,
        *(f"{metric_exprs[name]} AS {name}" for name in METRIC_COLUMNS),
    ]


def save_priority_view(warehouse: Warehouse, assumptions: Assumptions) -> None:
    """Save the scored view's assumptions in the warehouse, for sessions that do not share a catalog."""
    assumption_cols = [
        F.lit(float(value)).alias(name) for name, value in asdict(assumptions).items()
    ]
    warehouse.table("priority_view").replace(
        warehouse.spark.range(1, numPartitions=1).select(*assumption_cols)
    )


def load_saved_assumptions(warehouse: Warehouse) -> Assumptions | None:
    assumptions_table = warehouse.table("priority_view")
    return (
        Assumptions(**assumptions_table.read().first().asDict())
        if assumptions_table.exists()
        else None
    )


def open_priority_view(warehouse: Warehouse, view: str = PRIORITY_VIEW) -> DataFrame:
    """Publish the view with the saved assumptions, or the defaults. It reflects writes made through ``warehouse``."""
    warehouse.certificates.register(get_source_view_name(view))
    return publish_priority_view(
        warehouse.spark,
        get_source_view_name(view),
        view,
        load_saved_assumptions(warehouse) or DEFAULT_ASSUMPTIONS,
    )


def get_source_view_name(view: str) -> str:
    """Return the name under which a warehouse's typed table is registered as the source of ``view``."""
    return CERTIFICATES_VIEW if view == PRIORITY_VIEW else f"{view}_certificates"
