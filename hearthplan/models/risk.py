"""Predict the probability of an F or G label, to prioritise unassessed dwellings for assessment."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.functions.scoring import is_poor_label
from hearthplan.loading.cleaning import convert_types, deduplicate_portal
from hearthplan.models.features import BUILDING, building_features, with_building
from hearthplan.operators.skew import lookup_join, small_lookup_join
from hearthplan.policy import LABELS
from hearthplan.schema import ID, LABEL, POSTCODE
from hearthplan.sources.scratch import materialize

_INPUT_COLUMNS = [*BUILDING, POSTCODE]
# Feature hashing keeps the model size fixed regardless of the number of postcodes, valid or mistyped.
_N_HASHED_FEATURES = 2**15


def _with_features(df: DataFrame) -> DataFrame:
    numeric_features = {
        f"x{i}": F.zeroifnull(feature.cast("double"))
        for i, feature in enumerate(building_features())
    }
    hasher = FeatureHasher(
        inputCols=[*numeric_features, POSTCODE, "region"],
        outputCol="features",
        numFeatures=_N_HASHED_FEATURES,
    )
    return hasher.transform(
        df.withColumns({**numeric_features, "region": F.left(POSTCODE, F.lit(2))})
    )


def predict_poor_label_risk(portal: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Predict each dwelling's probability of being F or G from its type, age, size and postcode.

    Certificates referenced by a dwelling are held out of training, so ``known_poor`` can be used for evaluation.
    Rows with identical inputs are collapsed first to keep the training and scoring tables small.
    """
    labelled = materialize(
        with_building(convert_types(deduplicate_portal(portal)))
        .filter(F.col(LABEL).isin(*LABELS))
        .select(ID, *_INPUT_COLUMNS, is_poor_label().alias("known_poor"))
    )
    unreferenced = labelled.join(dwellings.select(ID).distinct(), ID, "anti")
    training = materialize(
        unreferenced.groupBy(
            *_INPUT_COLUMNS, F.expr("double(known_poor) AS label")
        ).count()
    )
    n_examples, n_poor = training.selectExpr(
        "zeroifnull(sum(count))", "zeroifnull(sum(count * label))"
    ).first()

    dwelling_inputs = with_building(dwellings, "surface").withColumnRenamed(
        "code_postal", POSTCODE
    )
    homes = lookup_join(
        dwelling_inputs, labelled.select(ID, "known_poor"), [ID], "left"
    )
    if n_poor in (0, n_examples):
        return homes.select(
            "dwelling_id",
            F.lit((n_poor + 1) / (n_examples + 2)).alias("poor_probability"),
            "known_poor",
        )

    # The L2 penalty is equivalent to a few rows, so a postcode needs enough examples to get a large coefficient.
    estimator = LogisticRegression(
        weightCol="count",
        regParam=2 / n_examples,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    model = estimator.fit(_with_features(training))
    predictions = model.transform(
        _with_features(dwelling_inputs.select(*_INPUT_COLUMNS).distinct())
    )
    risks = predictions.select(
        *_INPUT_COLUMNS, vector_to_array("probability")[1].alias("poor_probability")
    )
    return small_lookup_join(homes, risks, _INPUT_COLUMNS, nulls_match=True).select(
        "dwelling_id", "poor_probability", "known_poor"
    )
