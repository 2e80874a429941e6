"""Jobs that load certificates into the typed table from a portal extract, delivered files or staged imports."""

from collections.abc import Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthplan.analysis import dashboard
from hearthplan.functions.conversion import cast_column
from hearthplan.loading import cleaning, constraints, loads
from hearthplan.policy import PARIS_REGION, DEFAULT_ASSUMPTIONS, Assumptions, Scope
from hearthplan.schema import (
    AREA,
    BILL,
    CONSUMPTION,
    EXPIRY_DATE,
    STAGING_SCHEMA,
    YEAR_BUILT,
)
from hearthplan.sources import catalog
from hearthplan.sources.buckets import borrowed_name
from hearthplan.sources.extract_files import (
    DEFAULT_EXTRACT_FORMAT,
    ExtractFormat,
    read_archived_extracts,
    read_extracts,
)
from hearthplan.sources.reporting_copy import ReportingCopy
from hearthplan.sources.tables import DataDir, read_table, read_tables
from hearthplan.sources.warehouse import Warehouse


def extract_to_priority_table(
    spark: SparkSession,
    data_dir: DataDir,
    scope: Scope = PARIS_REGION,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    output_dir: str | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from the raw extract to the ranked renovation table.

    In-scope rows are staged, deduplicated by id (keeping the first), validated and cast. The job also writes
    the quarantine table, the typed table and the reporting copy, and publishes the scored view. Each write
    is a full overwrite, so an interrupted job is safe to rerun. ``renames`` maps source column names to
    their canonical names.
    """
    warehouse = Warehouse(spark, output_dir)
    extract_df = cleaning.prune_columns(
        read_table(spark, data_dir, "dpe_portal"), renames, also=["portal_row"]
    )
    loads.load_table(
        cleaning.filter_to_scope(extract_df, scope), "portal_row", warehouse
    )
    warehouse.certificates.register(catalog.CERTIFICATES_VIEW)
    reporting_copy = ReportingCopy(warehouse)
    reporting_copy.replace(
        catalog.publish_priority_view(
            spark, catalog.CERTIFICATES_VIEW, assumptions=assumptions
        )
    )
    return dashboard.priority_table_by_gain(reporting_copy.read())


def filter_extract_scope(
    spark: SparkSession, data_dir: DataDir, scope: Scope = PARIS_REGION
) -> DataFrame:
    """Filter the extract to the labels and departments in ``scope``, keeping all columns."""
    return cleaning.filter_to_scope(read_table(spark, data_dir, "dpe_portal"), scope)


def prune_extract_columns(
    spark: SparkSession, data_dir: DataDir, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the eleven certificate columns from the extract."""
    return cleaning.prune_columns(read_table(spark, data_dir, "dpe_portal"), renames)


def prepare_scoped_extract(
    spark: SparkSession,
    data_dir: DataDir,
    scope: Scope = PARIS_REGION,
    output_dir: str | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the in-scope subset of the extract as raw strings.

    Rows are not deduplicated or cleaned. The source is rejected if any of the eleven columns is missing
    after applying ``renames``.
    """
    extract_df = read_table(spark, data_dir, "dpe_portal")
    return loads.write_scoped_extract(
        extract_df, Warehouse(spark, output_dir), scope, renames
    )


def _read_delivered_records(
    spark: SparkSession, data_dir: DataDir, files: str | None, form: ExtractFormat
) -> DataFrame:
    if files:
        return read_extracts(spark, files, form)
    return read_archived_extracts(read_table(spark, data_dir, "dpe_file_lines"), form)


def load_staging_text(
    spark: SparkSession,
    data_dir: DataDir,
    files: str | None = None,
    output_dir: str | None = None,
    form: ExtractFormat = DEFAULT_EXTRACT_FORMAT,
) -> DataFrame:
    """Stage the delivered files as strings so that an invalid value cannot fail the import.

    Columns are matched by header name, and empty fields become null. Lines with malformed quoting or the
    wrong field count are quarantined. ``files`` is a directory or glob pattern; if omitted, the archived
    files are read. ``form`` specifies the delimiter, encoding and column aliases.
    """
    return loads.stage_records(
        _read_delivered_records(spark, data_dir, files, form),
        Warehouse(spark, output_dir),
    )


def load_delivered_files(
    spark: SparkSession,
    data_dir: DataDir,
    files: str | None = None,
    output_dir: str | None = None,
    form: ExtractFormat = DEFAULT_EXTRACT_FORMAT,
) -> DataFrame:
    """Load the delivered extract files into a new typed table.

    Keeps the first record per id, in file name order. See :func:`load_staging_text` for ``files`` and ``form``.
    """
    warehouse = Warehouse(spark, output_dir)
    records_df = loads.readable_records(
        _read_delivered_records(spark, data_dir, files, form), warehouse
    )
    return loads.load_table(records_df, "arrival", warehouse)


def number_duplicates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Show which rows deduplication would drop and whether they differ from the row it keeps.

    Each staging row gets a row number within its id, in arrival order, and a flag if its raw values differ
    from the first row's. Rows with a null id are numbered as one group.
    """
    return cleaning.number_duplicates(read_table(spark, data_dir, "dpe_staging"))


def deduplicate_by_key(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the first staging row for each id, with all columns and no type conversion."""
    return cleaning.deduplicate_keep_first(
        read_table(spark, data_dir, "dpe_staging"), "import_row"
    )


def convert_to_typed(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cast the staging columns to their target types and count the conversion failures per row.

    Dates are day/month/year, and numbers may use a decimal comma or point. Only the format is validated,
    not whether the value is plausible.
    """
    return cleaning.convert_with_failure_counts(
        read_table(spark, data_dir, "dpe_staging")
    )


def _select_raw_and_converted(
    spark: SparkSession, data_dir: DataDir, *columns: str
) -> DataFrame:
    select_exprs = [
        column
        for name in columns
        for column in (F.col(name).alias(f"{name}_text"), cast_column(name))
    ]
    return read_table(spark, data_dir, "dpe_staging").select(
        "import_row", *select_exprs
    )


def convert_expiry_date(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the raw and parsed expiry date for each staging row."""
    return _select_raw_and_converted(spark, data_dir, EXPIRY_DATE)


def convert_construction_year(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the raw and parsed construction year for each staging row."""
    return _select_raw_and_converted(spark, data_dir, YEAR_BUILT)


def convert_decimal_comma(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the raw and parsed area, consumption and bill for each staging row."""
    return _select_raw_and_converted(spark, data_dir, AREA, CONSUMPTION, BILL)


def check_primary_key(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the null, duplicate and already loaded ids in staging, as a dry run of a load.

    Always returns one row for each of the three violation types. A staging row may count towards two of them.
    """
    return constraints.count_key_violations(
        *read_tables(spark, data_dir, "dpe_staging", "dpe_final")
    )


def check_text_lengths(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the staged values that exceed the typed table's length limits, as a dry run of a load.

    Returns one row per string column. Lengths are in code points, including spaces.
    """
    return constraints.count_length_violations(
        read_table(spark, data_dir, "dpe_staging")
    )


def create_typed_table(
    spark: SparkSession,
    data_dir: DataDir,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Create the typed table in the catalog and backfill it with previously loaded certificates.

    If ``table`` is omitted, the catalog entry is removed afterwards.
    """
    with nullcontext(table) if table else borrowed_name(spark) as table_name:
        catalog.create_typed_table(
            spark, table_name, Warehouse(spark, output_dir).path(table_name)
        )
        loads.insert_rows(read_table(spark, data_dir, "dpe_final"), table_name)
        return spark.table(table_name)


def insert_clean_rows(
    spark: SparkSession,
    data_dir: DataDir,
    table: str | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append new, valid certificates from staging to a catalog table, creating it if it does not exist.

    Keeps the first row per id. A row with a null id, an overlong string or an already loaded id is
    quarantined with its rejection reason. In ``strict`` mode, any such row fails the entire load.
    """
    with nullcontext(table) if table else borrowed_name(spark) as table_name:
        if not spark.catalog.tableExists(table_name):
            create_typed_table(spark, data_dir, table_name, output_dir)
        loads.insert_imports(
            read_table(spark, data_dir, "dpe_staging"),
            table_name,
            Warehouse(spark, output_dir),
            strict,
        )
        return spark.table(table_name)


def load_typed_table(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load the staged imports into a new typed table, with one converted row per id.

    Deduplication keeps the earliest row. If it has a null id or an overlong string, it is quarantined with no
    fallback to a later duplicate. The staging table is dropped once the typed table is written.
    """
    return loads.load_table(
        read_table(spark, data_dir, "dpe_staging"),
        "import_row",
        Warehouse(spark, output_dir),
    )


def drop_staging(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load the staged imports and return each table's row count. Staging should be empty afterwards."""
    warehouse = Warehouse(spark, output_dir)
    loaded_df = loads.load_table(
        read_table(spark, data_dir, "dpe_staging"), "import_row", warehouse
    )

    def count_rows(table_name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(table_name).alias("table_name"), F.count("*").alias("n_rows")
        )

    return (
        count_rows("certificates", loaded_df)
        .union(count_rows("rejected_rows", warehouse.table("rejected_rows").read()))
        .union(count_rows("staging", warehouse.table("staging", STAGING_SCHEMA).read()))
    )


def append_import_batches(
    spark: SparkSession,
    data_dir: DataDir,
    run: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each valid import file to the typed table, rejecting invalid files in full.

    Returns one row per file with its status and violation counts: null ids, already loaded ids and overlong
    strings. For an id in several valid files, the earliest row is kept. Rerunning an import resumes where it
    stopped. ``run`` optionally names the import; a different import cannot reuse that name.
    """
    staging_df, existing_df = read_tables(spark, data_dir, "dpe_staging", "dpe_final")
    return loads.append_batches(
        staging_df, Warehouse.starting_from(existing_df, output_dir), run
    )


def merge_staging_into_final(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged imports into the typed table by certificate id.

    Returns the full merged table. ``merge_action`` marks each row as inserted, updated, unchanged
    (reimported with the same values) or untouched (not in the import). No rows are deleted.
    """
    staging_df, existing_df = read_tables(spark, data_dir, "dpe_staging", "dpe_final")
    return loads.merge_import(
        staging_df, Warehouse.starting_from(existing_df, output_dir)
    )
