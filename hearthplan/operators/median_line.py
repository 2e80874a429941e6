"""Approximate least absolute deviations (median) regression per group, with a guaranteed error bound."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.operators.skew import small_lookup_join
from hearthplan.sources.scratch import materialize


def fit_median_lines(points: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Fit a median regression line per group and return (group, n_rows, intercept, slope, error).

    ``points`` must have a string ``group``, a positive ``x`` and a ``y``.

    Each scan bins the points by the magnitude of x and by the sign and magnitude of their residual
    from the current line. Averaging can only understate the error, so the best fit to the bin means
    gives a lower bound on the error of any line and becomes the next candidate. A group converges when
    its line's true error is within ``tolerance`` of that bound, which usually takes two scans.
    """
    converged_dfs, bins_per_doubling = [], 4
    current_df = points.withColumns({"intercept": F.lit(0.0), "slope": F.lit(0.0)})
    while True:
        fits = materialize(_evaluate_and_refine_lines(current_df, bins_per_doubling))
        has_converged = F.col("error") <= F.col("bound") * (1 + tolerance) + tolerance
        converged_dfs.append(
            fits.where(has_converged).select(
                "group", "n_rows", "intercept", "slope", "error"
            )
        )
        unconverged_df = fits.where(~has_converged).selectExpr(
            "group", "next_intercept AS intercept", "next_slope AS slope"
        )
        if unconverged_df.isEmpty():
            return reduce(DataFrame.union, converged_dfs)
        current_df = small_lookup_join(
            points, unconverged_df, ["group"], nulls_match=True
        )
        bins_per_doubling *= 2


def _evaluate_and_refine_lines(points: DataFrame, bins_per_doubling: int) -> DataFrame:
    def refine_line(bins: pd.DataFrame) -> pd.DataFrame:
        x, y, residuals, weights = (
            bins[name].to_numpy(float) for name in ("x", "y", "miss", "n")
        )

        def fit_intercept(slope: float) -> tuple[float, float]:
            """Return the weighted median of ``y - slope * x`` and a descent direction (positive to increase the slope)."""
            order = np.argsort(y - slope * x)
            cumulative_weights = np.cumsum(weights[order])
            weights_above = np.clip(
                cumulative_weights - cumulative_weights[-1] / 2, 0, weights[order]
            )
            median_index = order[
                np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)
            ]
            return y[median_index] - slope * x[median_index], (
                2 * weights_above - weights[order]
            ) @ (x[order] - x[median_index])

        # The error is convex in the slope, so bracket the optimal slope and then find it by bisection.
        slope_bound = np.median(np.abs(y) / x) + 1e-12
        while slope_bound < 1e100 and (
            fit_intercept(slope_bound)[1] > 0 or fit_intercept(-slope_bound)[1] < 0
        ):
            slope_bound *= 4
        low, high = -slope_bound, slope_bound
        for _ in range(80):
            slope = (low + high) / 2
            intercept, descent_direction = fit_intercept(slope)
            low, high = (slope, high) if descent_direction >= 0 else (low, slope)
        return bins.iloc[:1][["group", "intercept", "slope"]].assign(
            n_rows=bins["n"].sum(),
            error=np.average(np.abs(residuals), weights=weights),
            bound=np.average(np.abs(y - intercept - slope * x), weights=weights),
            next_intercept=intercept,
            next_slope=slope,
        )

    bins = (
        points.withColumn("miss", F.expr("y - intercept - slope * x"))
        .groupBy(
            "group",
            "intercept",
            "slope",
            F.floor(F.log2("x") * bins_per_doubling).alias("size"),
            F.signum("miss").alias("side"),
            F.floor(F.log2(F.abs("miss")) * bins_per_doubling).alias("distance"),
        )
        .agg(
            F.count("*").alias("n"),
            *[F.avg(name).alias(name) for name in ("x", "y", "miss")]
        )
    )
    return bins.groupBy("group").applyInPandas(
        refine_line,
        "group string, intercept double, slope double, n_rows long, error double, bound double,"
        " next_intercept double, next_slope double",
    )
