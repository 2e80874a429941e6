"""Cluster renovation candidates by size, consumption and age."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.functions.scoring import is_poor_label
from hearthplan.models.features import PLAUSIBLE_YEARS
from hearthplan.operators.kmeans import with_cluster
from hearthplan.schema import AREA, CONSUMPTION, ID, YEAR_BUILT

_FEATURE_COLUMNS = ["size", "consumption", "age"]


def segment_dwellings(
    certificates: DataFrame, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return the k-means segment and distance to its centroid for each F or G dwelling with valid features."""
    has_valid_features = (
        (F.col(AREA) > 0)
        & (F.col(CONSUMPTION) > 0)
        & F.col(YEAR_BUILT).between(*PLAUSIBLE_YEARS)
    )
    features = certificates.filter(is_poor_label() & has_valid_features).select(
        ID, F.log(AREA), F.log(CONSUMPTION), YEAR_BUILT
    )
    clustered = with_cluster(
        _standardise_features(features.toDF(ID, *_FEATURE_COLUMNS)),
        _FEATURE_COLUMNS,
        n_segments,
        seed,
    )
    return clustered.selectExpr(ID, "cluster AS segment", "distance AS centre_distance")


def _standardise_features(df: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features are set to 0."""
    stats = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in _FEATURE_COLUMNS
    ]
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                _FEATURE_COLUMNS, df.agg(*stats).first()
            )
        }
    )
