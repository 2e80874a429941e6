"""Check budget algorithms that have no SQL equivalent against exhaustive search and their invariants."""

import itertools
import random
from datetime import date
from decimal import Decimal
from unittest import mock

import numpy as np
import pytest
from hearthplan.analysis.programme import ProgrammeTerms, build_works_programme
from hearthplan.models import overruns
from hearthplan.operators.knapsack import solve_knapsack
from hearthplan.plans.common_sql import CANDIDATES
from tests.support import values
from tests.tables import certificate, create_df

parametrize_datasets = pytest.mark.parametrize("tables", ["supplied", "odd", "empty"])


def build_lots_sql(group_keys):
    return f"""SELECT min(dwelling_id) AS first_dwelling_id, {group_keys}, count(*) FILTER (etiquette_dpe = 'G') AS n_g,
        sum(cost)::DOUBLE AS lot_cost
    FROM dwellings JOIN {CANDIDATES} USING (numero_dpe) GROUP BY {group_keys}, if(building_id IS NULL, dwelling_id, NULL)"""


def solve_knapsack_exactly(items, budget):
    """Return the optimal value for (value, cost) items, using dynamic programming on minimum cost per total value."""
    min_cost_by_value = {0: 0}
    for value, cost in items:
        for total_value, total_cost in list(min_cost_by_value.items()):
            if total_cost + cost <= min_cost_by_value.get(total_value + value, budget):
                min_cost_by_value[total_value + value] = total_cost + cost
    return max(min_cost_by_value)


def generate_random_items(count, max_value, seed):
    rng = random.Random(seed)
    item_values = [rng.randint(1, max_value) for _ in range(count)]
    return [
        (value, value * 10 + rng.randint(0, max_value * 3)) for value in item_values
    ]


@pytest.mark.parametrize(
    ("items", "budget"),
    [
        ([(2, 1), (1000, 1000)], 1000),
        ([(51, 500), (50, 499), (50, 499), (0, 0), (9999, 999)], 998),
        (generate_random_items(14, 1_000_000, seed=1), 20_000_000),
        (
            generate_random_items(6, 3000, seed=2)
            + generate_random_items(150, 4, seed=3),
            45_000,
        ),
    ],
    ids=["one large item", "two beat the best one", "huge values", "large and small"],
)
def test_knapsack_is_within_one_percent_of_optimum_when_greedy_fails(
    spark, items, budget
):
    rows = [
        (item_id, value, Decimal(cost)) for item_id, (value, cost) in enumerate(items)
    ]
    items_df = spark.createDataFrame(rows, "item long, value long, cost decimal(28,2)")
    selected_ids = values(solve_knapsack(items_df, Decimal(budget)), "item")
    assert len(set(selected_ids)) == len(selected_ids)
    assert sum(items[item_id][1] for item_id in selected_ids) <= budget
    assert sum(
        items[item_id][0] for item_id in selected_ids
    ) >= 0.99 * solve_knapsack_exactly(items, budget)


def test_programme_finds_optimal_schedule_for_small_portfolio(spark):
    # Four identical flats, with budget for one per year. Each earns 10,800 a year and can be renovated on 1 January.
    vacancy_dates = [
        date(2029, 1, 1),
        date(2026, 1, 1),
        date(2028, 1, 1),
        date(2027, 1, 1),
    ]
    dwellings = [
        {"dwelling_id": i, "landlord_id": 1, "numero_dpe": "shared"} for i in range(4)
    ]
    leases = [
        {
            "lease_id": i,
            "dwelling_id": i,
            "start_date": date(2020, 1, 1),
            "end_date": date(day.year - 1, 12, 31),
        }
        for i, day in enumerate(vacancy_dates)
    ]
    programme_df = build_works_programme(
        create_df(spark, "dwellings", dwellings),
        create_df(spark, "dpe_final", [certificate("shared")]),
        create_df(spark, "leases", leases),
        ProgrammeTerms(years=4, yearly_share=0.25),
    )
    expected = [(i, day, 0.0) for i, day in enumerate(vacancy_dates)]
    assert (
        values(programme_df, "first_dwelling_id", "works_date", "rent_lost") == expected
    )


@pytest.mark.parametrize("part_dwellings", [2000, 2])
def test_simulated_overrun_risk_approximates_exact_distribution(spark, part_dwellings):
    rates = [400.0, 700.0, 700.0, 850.0, 7000.0]
    areas = [20.0, 35.0, 50.0, 64.0, 90.0]
    certificates = [certificate(str(i), area=area) for i, area in enumerate(areas)] + [
        certificate("5", label="F")
    ]
    dwellings = [
        {"dwelling_id": i - 2, "landlord_id": 1, "numero_dpe": str(i)} for i in range(6)
    ]
    renovations = [
        {
            "work_id": i,
            "etiquette_avant": "G",
            "surface": 2.0,
            "invoiced_eur": 2 * rates[i],
        }
        for i in range(5)
    ]
    tables = {
        "dwellings": dwellings,
        "dpe_final": certificates,
        "renovations": renovations + renovations[-1:],
    }
    with mock.patch.object(overruns, "_PART_DWELLINGS", part_dwellings):
        risk, reversed_input_risk = (
            overruns.simulate_overrun_risk(
                *[create_df(spark, name, rows[::step]) for name, rows in tables.items()]
            ).first()
            for step in (1, -1)
        )
    outcomes = np.array(list(itertools.product(rates, repeat=5))) @ areas + 25_000
    assert risk == reversed_input_risk and risk[:3] == (1, 6, 800 * sum(areas) + 25_000)
    assert risk.overrun_probability == pytest.approx(
        (outcomes > risk.budget_total + 0.01).mean(), abs=0.03
    )
    for quantile, cost in ((0.5, risk.cost_p50), (0.9, risk.cost_p90)):
        assert (
            np.quantile(outcomes, quantile - 0.03)
            <= cost
            <= np.quantile(outcomes, quantile + 0.03)
        )
