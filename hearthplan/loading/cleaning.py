"""Cleaning steps that convert downloaded or imported text into typed certificates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.functions.conversion import PARSERS, cast_column
from hearthplan.operators.ordered import (
    with_window_columns,
    first_row_per_group,
    group_min,
    group_sum,
    group_row_number,
)
from hearthplan.policy import PARIS_REGION, Scope
from hearthplan.schema import CERTIFICATE_COLUMNS, DEPARTMENT, DETAIL_COLUMNS, ID, LABEL


def in_scope(scope: Scope = PARIS_REGION) -> Column:
    return F.col(LABEL).isin(*scope.labels) & F.col(DEPARTMENT).isin(*scope.departments)


def filter_to_scope(raw_df: DataFrame, scope: Scope = PARIS_REGION) -> DataFrame:
    """Return the rows whose label and department are in ``scope``, using exact string matching."""
    return raw_df.filter(in_scope(scope))


def prune_columns(
    raw_df: DataFrame,
    renames: Mapping[str, str] | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Apply any ``renames``, then select the eleven certificate columns followed by those in ``also``."""
    renamed_df = raw_df.withColumnsRenamed(dict(renames or {}))
    missing = [
        name for name in [*CERTIFICATE_COLUMNS, *also] if name not in renamed_df.columns
    ]
    if missing:
        raise ValueError(f"The source lacks these columns: {', '.join(missing)}")
    return renamed_df.select(*CERTIFICATE_COLUMNS, *also)


def convert_types(raw_df: DataFrame) -> DataFrame:
    """Cast the date, year and amount columns. Invalid values become null; no rows are dropped."""
    return raw_df.withColumns(
        {name: cast_column(name) for name in PARSERS if name in raw_df.columns}
    )


def convert_with_failure_counts(staging: DataFrame) -> DataFrame:
    """Cast the staging columns and count, per row, the values that conversion turned into null."""
    non_null_count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in PARSERS)
    typed_df = convert_types(
        staging.withColumn("values_stated", F.expr(non_null_count_sql))
    )
    return typed_df.selectExpr(
        "import_row",
        *CERTIFICATE_COLUMNS,
        f"values_stated - ({non_null_count_sql}) AS values_lost",
    )


def deduplicate_keep_first(df: DataFrame, order_by: str) -> DataFrame:
    """Keep the first row per id, ordered by the ``order_by`` column. Null ids form a single group."""
    return first_row_per_group(df, [ID], [order_by])


def deduplicate_portal(portal: DataFrame) -> DataFrame:
    """Keep the first downloaded row for each non-null id, leaving values as strings."""
    return deduplicate_keep_first(portal.filter(F.col(ID).isNotNull()), "portal_row")


def number_duplicates(staging: DataFrame) -> DataFrame:
    """Number each id's rows in arrival order and flag those that differ from the first."""
    # Exact duplicates share an import_row. The tie-breaker lets even a heavily skewed group be split.
    df = staging.withColumns(
        {"details": F.struct(*DETAIL_COLUMNS), "copy": F.monotonically_increasing_id()}
    )
    numbered_df = with_window_columns(
        df.select(ID, "import_row", "source_file", "details", "copy"),
        [ID],
        ["import_row", "copy"],
        numero_ligne=group_row_number(),
        n_copies=group_sum(F.lit(1)),
        first=group_min(F.struct("import_row", "details")),
    )
    differs_from_first = F.expr("NOT details <=> first.details").alias(
        "differs_from_first"
    )
    return numbered_df.select(
        ID, "numero_ligne", "import_row", "source_file", "n_copies", differs_from_first
    )
