"""Impute missing consumption and estimate energy prices per kWh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.loading.cleaning import convert_types, deduplicate_portal
from hearthplan.models.features import (
    PLAUSIBLE_AREAS,
    corrected,
    in_steps,
    log_ratio,
    plausible,
    ramps,
    smallness,
    with_building,
)
from hearthplan.operators.median_line import fit_median_lines
from hearthplan.operators.regression import cross_predict_merged, fold_of
from hearthplan.policy import MAX_CONSUMPTION_BY_LABEL, LABELS, POOR_LABELS
from hearthplan.schema import AREA, BILL, CONSUMPTION, HEATING, ID, LABEL
from hearthplan.sources.scratch import materialize

# Quantiles of the bill per square metre used as spline knots.
_KNOT_QUANTILES = [0.005, 0.02, 0.1, 0.3, 0.5, 0.7, 0.85, 0.95, 0.995]


def impute_consumption(certificates: DataFrame) -> DataFrame:
    """Predict consumption for every certificate and fill in missing values.

    The label gives a range and the energy bill per square metre locates a dwelling within it, so separate
    bill splines are fitted for F, G and the remaining labels. Predictions are out of fold: no row is
    predicted by a model trained on its own consumption.
    """
    df = with_building(certificates).withColumn(
        "intensity", F.log(F.col(BILL) / plausible(AREA, PLAUSIBLE_AREAS))
    )
    df = df.withColumn("intensity", in_steps(F.col("intensity"), 0.02))
    histogram = df.groupBy("intensity").count()
    knots = histogram.agg(
        F.percentile("intensity", _KNOT_QUANTILES, F.col("count"))
    ).first()[0] or [0.0]

    baseline = F.lit(float(MAX_CONSUMPTION_BY_LABEL["F"]))
    normalized_label = F.upper(F.trim(LABEL))
    examples = df.withColumns(
        {
            "intensity": plausible("intensity", (knots[0] - 0.5, knots[-1] + 0.5)),
            "letter": F.when(normalized_label.isin(*LABELS), normalized_label),
            "target": log_ratio(CONSUMPTION, baseline),
            "fold": fold_of(ID),
        }
    )

    letter = F.col("letter")
    size = F.col("size")
    intensity = F.col("intensity")
    bill_features = [
        intensity.isNull(),
        F.when(intensity.isNotNull(), smallness()),
        *ramps(intensity, knots),
    ]
    label_groups = [
        letter == "F",
        letter == "G",
        letter.isNull() | ~letter.isin(*POOR_LABELS),
    ]
    features = [
        size,
        *[letter == label for label in LABELS],
        *[
            F.when(in_group, feature)
            for in_group in label_groups
            for feature in bill_features
        ],
    ]
    return (
        cross_predict_merged(examples, ["letter", "size", "intensity"], features)
        .select(ID, CONSUMPTION, corrected(baseline).alias("predicted_conso"))
        .withColumn("filled_conso", F.coalesce(CONSUMPTION, "predicted_conso"))
    )


def estimate_energy_prices(portal: DataFrame) -> DataFrame:
    """Fit a fixed charge and price per kWh to the bills for each heating energy type, minimizing absolute error."""
    yearly_kwh = F.when(F.col(AREA) > 0, F.col(AREA) * F.col(CONSUMPTION))
    points = (
        convert_types(deduplicate_portal(portal))
        .select(HEATING, yearly_kwh, BILL)
        .toDF("group", "x", "y")
    )
    fitted_lines = fit_median_lines(materialize(points).filter("x > 0 AND y > 0"))
    return fitted_lines.toDF(
        HEATING, "n_rows", "fixed_charge", "price_per_kwh", "mean_abs_error"
    )
