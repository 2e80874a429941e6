"""Monte Carlo simulation of cost overruns per landlord, sampling historical invoice rates for each dwelling."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthplan.analysis.priorities import get_candidates
from hearthplan.functions.numbers import total
from hearthplan.functions.scoring import is_poor_label
from hearthplan.operators.ordered import (
    with_window_columns,
    group_sum,
    group_row_number,
)
from hearthplan.operators.skew import lookup_join, with_group_aggregates
from hearthplan.policy import DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import AREA, COST, DWELLING_COUNT, ID, LABEL, TOTAL_COST
from hearthplan.sources.scratch import materialize

# Each label's rates are summarised as the means of this many quantile bins, or kept as is if there are fewer.
_RATE_SLICES = 2**15
# Approximate number of dwellings per portfolio chunk, and number of dwellings sampled per batch within a chunk.
_PART_DWELLINGS, _DWELLINGS_AT_ONCE = 2000, 16


def simulate_overrun_risk(
    dwellings: DataFrame,
    certificates: DataFrame,
    renovations: DataFrame,
    trials: int = 8000,
    seed: int = 0,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each landlord's estimated budget, overrun probability, and median and 90th percentile cost.

    With 8,000 ``trials``, a probability has a standard error of at most 0.006.
    """
    rates = _rate_distributions(
        renovations, {"F": assumptions.cost_f, "G": assumptions.cost_g}
    )
    candidates = lookup_join(
        dwellings,
        get_candidates(certificates, assumptions).select(ID, LABEL, AREA, COST),
        [ID],
    )
    candidates = materialize(
        candidates.select("landlord_id", "dwelling_id", LABEL, AREA, COST)
    )
    candidates = with_group_aggregates(
        candidates,
        ["landlord_id"],
        F.count("*").alias(DWELLING_COUNT),
        total(COST).alias(TOTAL_COST),
    )
    candidates = candidates.withColumn(
        "part",
        F.pmod(
            F.xxhash64("dwelling_id"), F.ceil(F.col(DWELLING_COUNT) / _PART_DWELLINGS)
        ),
    )
    portfolio_cols = ["landlord_id", DWELLING_COUNT, TOTAL_COST]

    def simulate_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("dwelling_id")
        costs = np.zeros(trials)
        rng = np.random.default_rng([seed, chunk["dwelling_id"][0].as_py() % 2**64])
        for label, (n_rates, bin_means) in rates.items():
            areas = chunk[AREA].to_numpy()[chunk[LABEL].to_numpy() == label]
            for batch in np.split(
                areas, range(_DWELLINGS_AT_ONCE, len(areas), _DWELLINGS_AT_ONCE)
            ):
                costs += (
                    batch
                    @ bin_means[
                        rng.integers(n_rates, size=(len(batch), trials))
                        * len(bin_means)
                        // n_rates
                    ]
                )
        return (
            chunk.select(portfolio_cols)
            .slice(0, 1)
            .append_column("costs", pa.array([costs]))
        )

    def simulate_costs(df: DataFrame) -> DataFrame:
        schema = f"{candidates.select(*portfolio_cols).schema.toNullable().toDDL()}, costs array<double>"
        return df.groupBy("landlord_id", "part").applyInArrow(simulate_chunk, schema)

    is_large = F.col(DWELLING_COUNT) > _PART_DWELLINGS
    large_portfolio_costs = (
        simulate_costs(candidates.where(is_large))
        .select(*portfolio_cols, F.posexplode("costs").alias("trial", "cost"))
        .groupBy(*portfolio_cols, "trial")
        .agg(total("cost").alias("cost"))
        .groupBy(*portfolio_cols)
        .agg(F.collect_list("cost"))
    )
    overruns = F.filter("costs", lambda cost: cost - F.col(TOTAL_COST) > 0.01)
    return (
        simulate_costs(candidates.where(~is_large))
        .union(large_portfolio_costs)
        .withColumn("costs", F.sort_array("costs"))
        .select(
            *portfolio_cols,
            (F.size(overruns) / trials).alias("overrun_probability"),
            *[
                F.col("costs")[trials * percentile // 100].alias(f"cost_p{percentile}")
                for percentile in (50, 90)
            ],
        )
    )


def _rate_distributions(
    renovations: DataFrame, default_rates: dict[str, float]
) -> dict[str, tuple[int, np.ndarray]]:
    """Return each label's sample count and binned rates per m², using the default rate if it has no samples."""
    works = renovations.where(
        is_poor_label("etiquette_avant")
        & (F.col("surface") > 0)
        & (F.col("invoiced_eur") > 0)
    )
    works = works.selectExpr(
        "work_id", "etiquette_avant AS label", "invoiced_eur / surface AS rate"
    ).distinct()
    ranked = with_window_columns(
        materialize(works),
        ["label"],
        ["rate", "work_id"],
        place=group_row_number(),
        n=group_sum(F.lit(1)),
    )
    bin_index = F.expr(f"(place - 1) * least(n, {_RATE_SLICES}) div n")
    bins_by_label = (
        ranked.groupBy("label", "n", bin_index)
        .agg(F.avg("rate").alias("rate"))
        .toPandas()
        .groupby(["label", "n"])
    )
    observed_rates = {
        label: (n, np.sort(bins["rate"].to_numpy()))
        for (label, n), bins in bins_by_label
    }
    return {
        label: observed_rates.get(label, (1, np.array([float(rate)])))
        for label, rate in default_rates.items()
    }
