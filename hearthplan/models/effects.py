"""Estimate the effects of area, building type, heating energy and wall insulation on consumption."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.loading.cleaning import convert_types, deduplicate_portal
from hearthplan.operators.linear_systems import normal_cells, solve
from hearthplan.schema import AREA, BUILDING_TYPE, CONSUMPTION, HEATING, INSULATION
from hearthplan.sources.scratch import materialize

FACTORS = [BUILDING_TYPE, HEATING, INSULATION]


def estimate_effects(portal: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Fit a ridge regression of ln(consumption) on ln(area), building type, heating energy and insulation.

    The returned coefficients minimise the mean squared error plus a positive ``penalty`` times their sum of squares,
    excluding the intercept. Every level gets a coefficient, including null; none are collected to the driver.
    """
    if penalty <= 0:
        raise ValueError(
            "Without a penalty the coefficients are not determined, since no value is left out as a base."
        )
    # Terms are named 'factor=value', or just 'factor' when the value is null.
    one_hot_entries = [
        item
        for name in FACTORS
        for item in (F.concat_ws("=", F.lit(name), name), F.lit(1.0))
    ]
    terms = F.create_map(
        F.lit("intercept"), F.lit(1.0), F.lit("ln_area"), "ln_area", *one_hot_entries
    )
    examples = materialize(_compress_to_weighted_rows(portal)).withColumns(
        {"system": F.lit(0), "terms": terms}
    )
    term_counts = (
        examples.select(F.explode(F.map_keys("terms")).alias("term"), "weight")
        .groupBy("term")
        .sum("weight")
    )
    total_weight = examples.agg(F.sum("weight")).scalar()
    penalties = term_counts.filter("term != 'intercept'").select(
        F.lit(0), "term", "term", penalty * total_weight
    )
    name_parts = F.split("term", "=", 2)
    return term_counts.join(
        solve(normal_cells(examples).union(penalties)), "term"
    ).select(
        name_parts[0].alias("factor"),
        F.get(name_parts, 1).alias("factor_value"),
        F.col("sum(weight)").cast("long").alias("n_rows"),
        "coefficient",
    )


def _compress_to_weighted_rows(portal: DataFrame) -> DataFrame:
    """Compress each group of certificates with the same factor levels into two weighted rows.

    The rows lie on the group's regression line, one standard deviation on either side of its mean.
    This preserves the count, means and covariance, which are the sufficient statistics for least squares.
    """
    group_stats = (
        convert_types(deduplicate_portal(portal))
        .select(*FACTORS, F.log(AREA).alias("x"), F.log(CONSUMPTION).alias("y"))
        .groupBy(*FACTORS)
        .agg(
            F.regr_count("y", "x").alias("n"),
            F.regr_avgx("y", "x").alias("mean_x"),
            F.regr_avgy("y", "x").alias("mean_y"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_sxy("y", "x").alias("sxy"),
        )
        .filter("n > 0")
    )
    return group_stats.withColumn(
        "step", F.expr("explode(array(-sqrt(sxx / n), sqrt(sxx / n)))")
    ).selectExpr(
        *FACTORS,
        "n / 2 AS weight",
        "mean_x + step AS ln_area",
        "mean_y + step * coalesce(try_divide(sxy, sxx), 0) AS target",
    )
