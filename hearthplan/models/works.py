"""Models of renovation cost and post-renovation consumption, trained on completed works."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.functions.scoring import is_label_g, is_poor_label, renovation_cost
from hearthplan.models.features import (
    PLAUSIBLE_CONSUMPTIONS,
    building_features,
    corrected,
    log_ratio,
    plausible,
    with_building,
)
from hearthplan.operators.regression import cross_fit, fold_of, predict
from hearthplan.operators.skew import lookup_join
from hearthplan.policy import MAX_CONSUMPTION_BY_LABEL, DEFAULT_ASSUMPTIONS
from hearthplan.schema import AREA, BUILDING_TYPE, CONSUMPTION, ID, LABEL, YEAR_BUILT
from hearthplan.sources.scratch import materialize
from hearthplan.sources.warehouse import Warehouse


def _trade_features() -> Column:
    """Build a sparse feature map: the one-hot trade count, plus an indicator and a share of the job for each trade."""
    trades_sql = "coalesce(array_distinct(array_compact(trades)), array())"
    return F.expr(f"""map_from_entries(concat(
            array(('count=' || coalesce(string(n_trades), 'unknown') AS term, 1D AS x)),
            transform({trades_sql}, trade -> ('done=' || trade AS term, 1D AS x)),
            transform({trades_sql}, trade -> ('part=' || trade AS term, 1D / (n_trades + 1) AS x))
        ))""")


def _with_work_attributes(works: DataFrame, area_col: str) -> DataFrame:
    return with_building(works, area_col).withColumn(
        "n_trades", F.array_size(F.array_distinct(F.array_compact("trades")))
    )


def _base_features() -> list[Column]:
    """Return the building features and the log trade count, which covers counts too rare for a reliable one-hot term."""
    return [*building_features(), F.log1p("n_trades")]


def _cost_features() -> list[Column]:
    return [F.col("etiquette_avant") == "G", *_base_features()]


def _flat_cost() -> Column:
    return renovation_cost(
        DEFAULT_ASSUMPTIONS, label="etiquette_avant", area="surface"
    ).alias("flat_cost")


@dataclass(frozen=True)
class CostModel:
    """Regression model that adjusts the flat rate per m² for building attributes and trades."""

    coefficients: DataFrame  # one row per term

    def save(self, warehouse: Warehouse) -> None:
        warehouse.table("cost_model").replace(self.coefficients)

    @classmethod
    def load(cls, warehouse: Warehouse) -> Self:
        return cls(warehouse.table("cost_model").read())

    def price(self, planned_works: DataFrame) -> DataFrame:
        """Add ``predicted_cost`` to planned works on F and G dwellings. Expects the same schema as completed works."""
        predictions = predict(
            _with_work_attributes(planned_works, "surface"),
            _cost_features(),
            _trade_features(),
            self.coefficients,
        )
        return predictions.select(
            *planned_works.columns, corrected(_flat_cost()).alias("predicted_cost")
        )


def train_cost_model(renovations: DataFrame) -> tuple[CostModel, DataFrame]:
    """Train a cost model and return it with out-of-fold predictions for the completed works."""
    works = (
        renovations.filter(is_poor_label("etiquette_avant") & (F.col("surface") > 0))
        .select(
            "work_id",
            "etiquette_avant",
            BUILDING_TYPE,
            YEAR_BUILT,
            "surface",
            "trades",
            "invoiced_eur",
        )
        .distinct()
    )
    examples = works.withColumns(
        {"target": log_ratio("invoiced_eur", _flat_cost()), "fold": fold_of("work_id")}
    )
    fit = cross_fit(
        _with_work_attributes(examples, "surface"), _cost_features(), _trade_features()
    )
    predicted_cost = corrected(_flat_cost()).alias("predicted_cost")
    return CostModel(fit.coefficients), fit.held_out.select(
        "work_id", _flat_cost(), "invoiced_eur", predicted_cost
    )


def predict_consumption_after_works(
    renovations: DataFrame, certificates: DataFrame
) -> DataFrame:
    """Return out-of-fold predictions of post-renovation consumption, with folds grouped by certificate to avoid leakage."""
    pre_renovation = certificates.filter(F.col(CONSUMPTION) > 0).select(
        ID, LABEL, BUILDING_TYPE, YEAR_BUILT, AREA, CONSUMPTION
    )
    works = materialize(
        lookup_join(
            renovations.select("work_id", ID, "trades", "conso_apres"),
            pre_renovation,
            [ID],
        ).distinct()
    )
    initial_consumption = plausible(CONSUMPTION, PLAUSIBLE_CONSUMPTIONS)
    features = [
        F.log(initial_consumption / MAX_CONSUMPTION_BY_LABEL["F"]),
        initial_consumption.isNull(),
        is_label_g(),
        *_base_features(),
    ]
    baseline = F.lit(DEFAULT_ASSUMPTIONS.target_conso)
    examples = works.withColumns(
        {"target": log_ratio("conso_apres", baseline), "fold": fold_of(ID)}
    )
    return cross_fit(
        _with_work_attributes(examples, AREA), features, _trade_features()
    ).held_out.select(
        "work_id",
        F.col(CONSUMPTION).alias("conso_before"),
        "conso_apres",
        corrected(baseline).alias("predicted_after"),
    )
