"""Data quality reports on the rows and values that a lenient load accepts or drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.functions.conversion import PARSERS, cast_column
from hearthplan.functions.numbers import total
from hearthplan.functions.scoring import (
    is_scorable,
    label_for_consumption,
    renovation_cost,
)
from hearthplan.loading.cleaning import convert_types, deduplicate_keep_first, in_scope
from hearthplan.loading.constraints import too_long
from hearthplan.operators.quantiles import build_distribution, median, quantile
from hearthplan.operators.skew import lookup_join, small_lookup_join
from hearthplan.policy import PARIS_REGION, DEFAULT_ASSUMPTIONS, Assumptions, Scope
from hearthplan.schema import (
    AREA,
    BILL,
    BUILDING_TYPE,
    CERTIFICATE_COLUMNS,
    CONSUMPTION,
    DEPARTMENT,
    DETAIL_COLUMNS,
    DWELLING_COUNT,
    EXPIRY_DATE,
    ID,
    LABEL,
    MAX_LENGTHS,
)
from hearthplan.sources.scratch import materialize


def conversion_failures(staging: DataFrame) -> DataFrame:
    """Count missing, converted and failed values per batch and cast column, with the most frequent failed value."""

    def build_outcome_struct(name: str) -> Column:
        outcome = (
            F.when(cast_column(name).isNotNull(), "converted")
            .when(F.trim(name) != "", "failed")
            .otherwise("missing")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            outcome.alias("outcome"),
            F.col(name).alias("text"),
        )

    outcome_counts = (
        staging.select(
            "source_file",
            F.inline(F.array(*[build_outcome_struct(name) for name in PARSERS])),
        )
        .groupBy(
            "source_file",
            "column_name",
            "outcome",
            F.expr("if(outcome = 'failed', text, NULL) AS failure"),
        )
        .count()
    )
    return outcome_counts.groupBy("source_file", "column_name").agg(
        *[
            F.expr(f"sum(if(outcome = '{kind}', count, 0)) AS n_{kind}")
            for kind in ("missing", "converted", "failed")
        ],
        F.expr(
            "min_by(failure, struct(-count, failure)) FILTER (WHERE outcome = 'failed') AS commonest_failure"
        ),
    )


def find_conflicting_duplicates(
    staging: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return the ids with conflicting rows, the columns that differ and the resulting renovation cost range.

    Most ids are unique, so a count filters them out before any rows are compared.
    """
    duplicate_ids = materialize(
        staging.groupBy(ID).count().filter("count > 1").select(ID)
    )
    versions = (
        lookup_join(staging, duplicate_ids, [ID], "semi")
        .groupBy(*CERTIFICATE_COLUMNS)
        .count()
    )
    version_costs = convert_types(
        versions.withColumn("text", F.struct(*DETAIL_COLUMNS))
    ).select(
        ID,
        "text",
        "count",
        F.when(is_scorable(), renovation_cost(assumptions)).alias("cost"),
    )

    def get_name_if_conflicting(name: str) -> Column:
        is_partly_null = f"count(text.{name}) BETWEEN 1 AND count(*) - 1"
        return F.expr(
            f"if(min(text.{name}) != max(text.{name}) OR {is_partly_null}, '{name}', NULL)"
        )

    return (
        version_costs.groupBy(ID)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.concat_ws(
                ",", *[get_name_if_conflicting(name) for name in DETAIL_COLUMNS]
            ).alias("differing_columns"),
            F.min("cost").alias("cost_min"),
            F.max("cost").alias("cost_max"),
        )
        .filter("n_versions > 1")
    )


def reconcile_load(portal: DataFrame, scope: Scope = PARIS_REGION) -> DataFrame:
    """Count, per department, the downloaded rows that reach the dashboard and those dropped at each step.

    Every in-scope row with an id is initially counted as a duplicate. Each id's first row is then
    reassigned to its actual outcome, which avoids grouping the remaining rows by id.
    """
    initial_outcome = F.when(
        in_scope(scope), F.when(F.col(ID).isNull(), "null_id").otherwise("duplicate")
    )
    final_outcome = (
        F.when(too_long(), "too_long")
        .when(F.coalesce(cast_column(AREA), F.lit(0)) <= 0, "no_area")
        .when(cast_column(CONSUMPTION).isNull(), "no_consumption")
        .otherwise("scored")
    )
    eligible_df = portal.filter(in_scope(scope) & F.col(ID).isNotNull()).withColumn(
        "reached", final_outcome
    )
    adjustments = deduplicate_keep_first(eligible_df, "portal_row").selectExpr(
        DEPARTMENT, "stack(2, reached, 1, 'duplicate', -1)"
    )
    return (
        portal.select(
            DEPARTMENT,
            initial_outcome.otherwise("out_of_scope").alias("outcome"),
            F.lit(1).alias("rows"),
        )
        .union(adjustments)
        .groupBy(DEPARTMENT, "outcome")
        .agg(F.sum("rows").alias("n_rows"))
        .filter("n_rows > 0")
    )


def profile_columns(certificates: DataFrame) -> DataFrame:
    """Compute the null count, distinct count, minimum, median and maximum of each column.

    Strings are measured by length and dates in days since the Unix epoch.
    """

    def build_stack_args(name: str) -> str:
        if name in MAX_LENGTHS:
            return f"'{name}', {name}, double(length({name}))"
        return f"'{name}', NULL, double({f'unix_date({name})' if name == EXPIRY_DATE else name})"

    stack_sql = f"stack({len(CERTIFICATE_COLUMNS)}, {', '.join(map(build_stack_args, CERTIFICATE_COLUMNS))})"
    measure_counts = materialize(
        certificates.selectExpr(f"{stack_sql} AS (column_name, text, measure)")
        .groupBy("column_name", "measure")
        .agg(F.count("*").alias("rows"), F.count_distinct("text").alias("texts"))
    )
    column_stats = measure_counts.groupBy("column_name").agg(
        F.expr("sum(if(measure IS NULL, rows, 0)) AS n_null"),
        F.expr("sum(if(measure IS NULL, 0, greatest(texts, 1))) AS n_distinct"),
        F.min("measure").alias("min_value"),
        F.max("measure").alias("max_value"),
    )
    medians = build_distribution(
        measure_counts, ["column_name"], "measure", "rows"
    ).agg(median().alias("median_value"))
    columns_df = certificates.sparkSession.range(1).select(
        F.explode(F.lit(CERTIFICATE_COLUMNS)).alias("column_name")
    )
    return (
        columns_df.join(column_stats, "column_name", "left")
        .join(medians, "column_name", "left")
        .fillna({"n_null": 0, "n_distinct": 0})
        .select(
            "column_name",
            "n_null",
            "n_distinct",
            "min_value",
            "median_value",
            "max_value",
        )
    )


def label_confusion_matrix(
    certificates: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Cross-tabulate stated labels against labels derived from consumption, with the renovation budget under each."""

    def compute_budget(label_column: str) -> Column:
        return total(F.when(is_scorable(), renovation_cost(assumptions, label_column)))

    return (
        certificates.withColumn(
            "derived_label", label_for_consumption(F.col(CONSUMPTION))
        )
        .groupBy(LABEL, "derived_label")
        .agg(
            F.count("*").alias(DWELLING_COUNT),
            compute_budget(LABEL).alias("budget_stated"),
            compute_budget("derived_label").alias("budget_derived"),
        )
    )


def find_outliers(certificates: DataFrame, iqr_factor: float = 3.0) -> DataFrame:
    """Return area, consumption and bill values more than ``iqr_factor`` interquartile ranges below Q1 or above Q3.

    Quartiles are computed per building type and label.
    """
    group_keys = [BUILDING_TYPE, LABEL, "column_name"]
    unpivoted_df = certificates.unpivot(
        [ID, BUILDING_TYPE, LABEL], [AREA, CONSUMPTION, BILL], "column_name", "observed"
    )
    quartiles = build_distribution(unpivoted_df, group_keys, "observed").agg(
        quantile(25).alias("q1"), quantile(75).alias("q3")
    )
    observed = F.col("observed")
    q1 = F.col("q1")
    q3 = F.col("q3")
    excess = F.greatest(
        q1 - iqr_factor * (q3 - q1) - observed, observed - (q3 + iqr_factor * (q3 - q1))
    )
    return (
        small_lookup_join(unpivoted_df, quartiles, group_keys, nulls_match=True)
        .filter(excess > 1e-6)
        .select(ID, "column_name", "observed", "q1", "q3")
    )
