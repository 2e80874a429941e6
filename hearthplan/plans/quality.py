"""Data quality reports for extracts, staged imports and the typed table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthplan.analysis import geography
from hearthplan.loading import constraints, quality
from hearthplan.policy import PARIS_REGION, DEFAULT_ASSUMPTIONS, Assumptions, Scope
from hearthplan.schema import FOREIGN_KEYS
from hearthplan.sources.tables import DataDir, read_table, read_tables


def conversion_failure_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report type conversion failures by import file and column.

    Blank values count as missing, not as failed. The most frequent failing value usually indicates which
    format to raise with the data provider.
    """
    return quality.conversion_failures(read_table(spark, data_dir, "dpe_staging"))


def conflicting_duplicates(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Find duplicate ids whose staging rows have conflicting values.

    Returns one row per id whose raw values differ, with the differing columns and the minimum and maximum
    renovation cost across its rows.
    """
    return quality.find_conflicting_duplicates(
        read_table(spark, data_dir, "dpe_staging"), assumptions
    )


def load_reconciliation(
    spark: SparkSession, data_dir: DataDir, scope: Scope = PARIS_REGION
) -> DataFrame:
    """Reconcile the extract's row count with the count on the dashboard.

    Per department, each row is attributed to the first step that drops it, or counted as scored. The counts
    sum to the extract's row count.
    """
    return quality.reconcile_load(read_table(spark, data_dir, "dpe_portal"), scope)


def profile_typed_table(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile each column of the typed table: null count, distinct count, minimum, median and maximum.

    All statistics are exact. Strings are measured by length, and dates in days since the Unix epoch.
    """
    return quality.profile_columns(read_table(spark, data_dir, "dpe_final"))


def label_grid_check(
    spark: SparkSession,
    data_dir: DataDir,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Measure mismatches between label and consumption, and their budget impact.

    Returns one row per pair of stated and consumption-derived labels, with the renovation cost under each.
    """
    return quality.label_confusion_matrix(
        read_table(spark, data_dir, "dpe_final"), assumptions
    )


def outlier_certificates(
    spark: SparkSession, data_dir: DataDir, factor: float = 3.0
) -> DataFrame:
    """Find numeric outliers using the interquartile range (IQR).

    Returns one row per area, consumption or bill value more than ``factor`` IQRs outside the quartiles for
    its building type and label.
    """
    return quality.find_outliers(read_table(spark, data_dir, "dpe_final"), factor)


def location_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find certificates that the dashboard groups under an incorrect or unknown location.

    Postcode, department and municipality are validated against the municipality register in that order, and
    the first failed check is reported.
    """
    return geography.find_location_mismatches(
        *read_tables(spark, data_dir, "dpe_final", "communes")
    )


def resolve_commune_names(
    spark: SparkSession, data_dir: DataDir, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match municipality names to INSEE codes so that reports can group by code.

    Returns one row per distinct name and postcode. The match is the municipality in that postcode with the
    smallest edit distance, with ties broken by lowest code. Names beyond ``max_edits`` are left unmatched.
    """
    return geography.resolve_names(
        *read_tables(spark, data_dir, "dpe_final", "communes"), max_edits
    )


def dangling_links(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the null and orphaned references per foreign key. Reports that join on the key drop these rows."""
    reports = []
    for child_table, foreign_key, parent_table, parent_key in FOREIGN_KEYS:
        child_df, parent_df = read_tables(spark, data_dir, child_table, parent_table)
        violations_df = constraints.count_foreign_key_violations(
            child_df, foreign_key, parent_df, parent_key
        )
        reports.append(
            violations_df.select(
                F.lit(f"{child_table}.{foreign_key}").alias("link"),
                F.lit(parent_table).alias("target"),
                "*",
            )
        )
    return reduce(DataFrame.union, reports)
