"""Check models for held-out accuracy, agreement with direct solutions, and absence of target leakage."""

import itertools
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from hearthplan.models import consumption, effects, linkage, risk, segments, works
from hearthplan.session import TASK_UNKNOWNS
from hearthplan.sources.warehouse import Warehouse
from tests.support import new_session, count_shuffled_rows, values
from tests.tables import certificate, create_df, make_text_certificate

parametrize_datasets = pytest.mark.parametrize("tables", ["supplied", "odd", "empty"])


def _beats_baseline_sql(prediction, baseline, actual, max_error_ratio):
    error_template = f"avg(abs(ln({{}} / {actual})))"
    return f"{error_template.format(prediction)} <= {max_error_ratio} * {error_template.format(baseline)}"


def test_distributed_effects_match_single_task_solution(spark):
    rows = [
        make_text_certificate(
            str(i),
            portal_row=i,
            isolation_murs=f"remark={i}",
            area=str(9 + i % 2),
            conso=str(i + 1),
        )
        for i in range(12)
    ]
    constrained_spark = new_session(spark, {TASK_UNKNOWNS: "8"})
    single_task, distributed = (
        {
            tuple(row[:3]): row.coefficient
            for row in effects.estimate_effects(
                create_df(session, "dpe_portal", rows)
            ).collect()
        }
        for session in (spark, constrained_spark)
    )
    assert (
        "isolation_murs",
        "remark=11",
        1,
    ) in distributed and distributed == pytest.approx(single_task, abs=1e-7)


def _least_absolute_error(x, y):
    """Return the minimum MAE of a linear fit. An optimal line passes through a data point with a weighted-median slope."""
    min_error = np.abs(y - np.median(y)).mean()
    for anchor_x, anchor_y in zip(x, y):
        dx, dy = x - anchor_x, y - anchor_y
        slopes = dy[dx != 0] / dx[dx != 0]
        weights = np.abs(dx[dx != 0])
        if len(slopes):
            slope = np.quantile(slopes, 0.5, weights=weights, method="inverted_cdf")
            min_error = min(min_error, np.abs(dy - slope * dx).mean())
    return min_error


@pytest.mark.parametrize(
    ("areas", "used"),
    [([], 0), ([50.1] * 9, 1), ([20, 20.01, 20.02, 20.03, 20.04, 900], 6)],
)
def test_segmentation_handles_few_distinct_dwellings(spark, areas, used):
    certificates_df = create_df(
        spark,
        "dpe_final",
        [certificate(str(i), area=area) for i, area in enumerate(areas)],
    )
    assignments = segments.segment_dwellings(certificates_df).collect()
    assert len(assignments) == len(areas)
    assert {row.segment for row in assignments} == set(range(1, used + 1))
    assert all(row.centre_distance < 1e-9 for row in assignments)


def test_consumption_imputation_has_no_target_leakage(spark):
    certificates = [
        certificate(str(i), conso=421.0 + i, bill=5.0 * (421 + i)) for i in range(120)
    ]

    def predict_consumption(own_conso):
        certificates_df = create_df(
            spark,
            "dpe_final",
            [*certificates, certificate("own", conso=own_conso, bill=2500.0)],
        )
        return dict(
            values(
                consumption.impute_consumption(certificates_df),
                "numero_dpe",
                "predicted_conso",
            )
        )

    without_target = predict_consumption(None)
    with_target = predict_consumption(560.0)
    assert without_target["own"] == pytest.approx(500, rel=0.03)
    assert with_target["own"] == pytest.approx(without_target["own"], rel=1e-9)
    assert with_target != pytest.approx(without_target, rel=1e-9)


def test_saved_cost_model_prices_planned_works_despite_invoice_outliers(
    spark, tmp_path
):
    rates = {("murs",): 200, ("toiture",): 300, ("murs", "toiture"): 500}
    renovations = [
        {
            "work_id": i,
            "etiquette_avant": "F",
            "surface": 50.0,
            "trades": trades,
            "invoiced_eur": 50.0 * rates[trades],
        }
        for i, trades in zip(range(90), itertools.cycle(rates))
    ]
    for renovation in renovations[::11]:
        renovation["invoiced_eur"] *= 10
    renovations[1]["surface"] = 1e308
    model, predictions_df = works.train_cost_model(
        create_df(spark, "renovations", renovations)
    )
    assert predictions_df.where("work_id = 0").first().predicted_cost == pytest.approx(
        10_000, rel=0.03
    )

    model.save(Warehouse(spark, str(tmp_path)))
    planned_works = [
        {
            "etiquette_avant": "F",
            "surface": 50.0,
            "trades": ["toiture", "murs", "toiture"],
        }
    ]
    priced_df = works.CostModel.load(Warehouse(spark, str(tmp_path))).price(
        create_df(spark, "renovations", planned_works)
    )
    assert priced_df.first().predicted_cost == pytest.approx(25_000, rel=0.03)


def test_linkage_finds_earliest_certificate_despite_unrelated_candidates(spark):
    def make_portal_row(numero_dpe, street_number, street, issue_year, area="50"):
        address_fields = {
            "adresse_ban": f"{street_number} {street}",
            "complement_adresse": "Porte 1",
        }
        return make_text_certificate(
            f"{numero_dpe} {street_number}",
            area=area,
            date_etablissement_dpe=date(issue_year, 1, 1),
            **address_fields,
        )

    def make_certificate_pair(street_number):
        return [
            make_portal_row("typo", street_number, "rue des Lilaz", 2015, "49"),
            make_portal_row("clean", street_number, "rue des Lilas", 2020),
        ]

    unrelated_rows = [
        make_portal_row(f"other {area}", 2, "quai du Port", 2010, area)
        for area in ("49,5", "50", "50,5")
    ]
    rows = [
        row | {"portal_row": i}
        for i, row in enumerate(
            [*make_certificate_pair(1), *make_certificate_pair(2), *unrelated_rows]
        )
    ]
    defaults = {
        "complement": "porte 1",
        "code_postal": "75011",
        "annee_construction": 1930,
        "surface": 50.0,
    }
    addresses = ["1 rue des Lilas", "2 rue des Lilas", "2 rue des Lillas"]
    dwellings = [
        defaults | {"dwelling_id": i, "adresse": address}
        for i, address in enumerate(addresses)
    ]
    links_df = linkage.link_dwellings(
        create_df(spark, "dwellings", dwellings), create_df(spark, "dpe_portal", rows)
    )
    assert values(links_df, "dwelling_id", "matched_dpe") == [
        (0, "typo 1"),
        (1, "typo 2"),
        (2, "typo 2"),
    ]


def test_linkage_matches_dwelling_without_postcode_despite_candidates_closer_in_area(
    either_spark,
):
    # The address and its certificates are synthetic test data.
    def make_portal_row(numero_dpe, postcode, area, construction_year, issue_year):
        address_fields = {
            "adresse_ban": "12 rue Victor Hugo",
            "complement_adresse": "Étage 1",
            "code_postal_ban": postcode,
        }
        return (
            make_text_certificate(
                numero_dpe,
                area=area,
                year=construction_year,
                date_etablissement_dpe=date(issue_year, 1, 1),
            )
            | address_fields
        )

    competing_rows = [
        make_portal_row(f"rival {area}", "93100", area, "1990", 2015)
        for area in ("49,7", "50,3", "50,6")
    ]
    rows = [
        row | {"portal_row": i}
        for i, row in enumerate(
            [*competing_rows, make_portal_row("own", "75011", "51", "1960", 2020)]
        )
    ]
    defaults = {
        "adresse": "12 rue Victor Hugo",
        "complement": "etage 1",
        "annee_construction": 1960,
    }
    dwellings = [
        defaults | {"dwelling_id": i, "surface": area}
        for i, area in enumerate([50.0, 50.0, None])
    ]
    links_df = linkage.link_dwellings(
        create_df(either_spark, "dwellings", dwellings),
        create_df(either_spark, "dpe_portal", rows),
    )
    assert values(links_df, "dwelling_id", "matched_dpe") == [
        (0, "own"),
        (1, "own"),
        (2, "own"),
    ]


def test_linkage_matches_certificate_without_door_only_if_unambiguous(spark):
    # The address and its certificates are synthetic test data.
    def make_portal_row(numero_dpe, door, area, issue_year):
        address_fields = {"adresse_ban": "3 rue des Lilas", "complement_adresse": door}
        return make_text_certificate(
            numero_dpe,
            area=str(area),
            date_etablissement_dpe=date(issue_year, 1, 1),
            **address_fields,
        )

    area_by_door = {"porte 1": 50.0, "porte 2": 50.5, "porte 3": 80.0}
    rows = [
        make_portal_row(door, door, area, 2020) for door, area in area_by_door.items()
    ]
    rows += [
        make_portal_row("either small flat", None, 50.2, 2015),
        make_portal_row("the large flat", None, 81, 2015),
    ]
    defaults = {
        "adresse": "3 rue des Lilas",
        "code_postal": "75011",
        "annee_construction": 1930,
    }
    dwellings = [
        defaults | {"dwelling_id": i, "complement": door, "surface": area_by_door[door]}
        for i, door in enumerate(area_by_door)
    ]
    portal_df = create_df(
        spark, "dpe_portal", [row | {"portal_row": i} for i, row in enumerate(rows)]
    )
    links_df = linkage.link_dwellings(
        create_df(spark, "dwellings", dwellings), portal_df
    )
    assert values(links_df, "dwelling_id", "matched_dpe") == [
        (0, "porte 1"),
        (1, "porte 2"),
        (2, "the large flat"),
    ]


def test_pruned_pairs_cannot_have_positive_log_odds():
    other_max_weights = [
        max(weights)
        for field, weights in linkage._MATCH_WEIGHTS.items()
        if field != "door"
    ]
    max_base_log_odds = (
        linkage._PRIOR_LOG_ODDS
        + sum(other_max_weights)
        + max(linkage._STREET_MATCH_WEIGHTS.values())
    )
    assert (
        max_base_log_odds
        + min(linkage._MATCH_WEIGHTS["door"])
        + max(linkage._AREA_MATCH_WEIGHTS)
        <= 0
    )
    assert max_base_log_odds + min(linkage._AREA_MATCH_WEIGHTS) <= 0


def test_linkage_does_not_shuffle_one_row_per_blocking_key(spark):
    # The addresses and their certificates are synthetic test data.
    addresses = [
        f"{street_number} boulevard des Anciens Combattants"
        for street_number in range(1, 101)
    ]
    defaults = {
        "complement": "porte 1",
        "code_postal": "75011",
        "annee_construction": 1930,
        "surface": 50.0,
    }
    dwellings = [
        defaults | {"dwelling_id": i, "adresse": address}
        for i, address in enumerate(addresses)
    ]
    rows = [
        make_text_certificate(
            str(i), area="50", adresse_ban=address, complement_adresse="Porte 1"
        )
        | {"portal_row": i}
        for i, address in enumerate(addresses)
    ]

    def run_linkage(session):
        return linkage.link_dwellings(
            create_df(session, "dwellings", dwellings),
            create_df(session, "dpe_portal", rows),
        )

    assert values(run_linkage(spark), "dwelling_id", "matched_dpe") == [
        (i, str(i)) for i in range(len(addresses))
    ]
    assert (
        0 < count_shuffled_rows(spark, run_linkage) < 20 * (len(dwellings) + len(rows))
    )


def test_risk_prediction_has_no_target_leakage(spark):
    training_rows = [
        make_text_certificate(str(i), label="GC"[i % 2], year=["1930", "2010"][i % 2])
        for i in range(40)
    ]
    dwellings_df = create_df(
        spark,
        "dwellings",
        [{"dwelling_id": 1, "numero_dpe": "own", "annee_construction": 1930}],
    )

    def predict_risk(own_label):
        rows = [*training_rows, make_text_certificate("own", label=own_label)]
        portal_df = create_df(
            spark, "dpe_portal", [row | {"portal_row": i} for i, row in enumerate(rows)]
        )
        return risk.predict_poor_label_risk(portal_df, dwellings_df).first()

    prediction_g = predict_risk("G")
    prediction_a = predict_risk("A")
    assert (prediction_g.known_poor, prediction_a.known_poor) == (True, False)
    assert (
        prediction_g.poor_probability == pytest.approx(prediction_a.poor_probability)
        and prediction_g.poor_probability > 0.8
    )


def test_linkage_handles_abbreviations_typos_and_missing_values(either_spark):
    def make_portal_row(numero_dpe, door, area, issue_year=2022):
        address_fields = {
            "adresse_ban": "12 avenue des Érables",
            "complement_adresse": door,
        }
        return make_text_certificate(
            numero_dpe,
            area=str(area),
            date_etablissement_dpe=date(issue_year, 1, 1),
            **address_fields,
        )

    rows = [
        make_portal_row(f"flat {i}", f"Étage {i} porte 1", round(20 * 1.1**i))
        for i in range(30)
    ]
    rows.append(
        make_portal_row("flat 3, earlier", "ÉTAGE 3 PORTE 1", 27.3, issue_year=2019)
    )
    expected = {
        ("12 AV. DES ERABLES", "etg 5 pte 1", 32.5): "flat 5",
        ("12 avenue des Érabbles", "Étage 6 porte 1", None): "flat 6",
        ("12 avenue des Érables", None, 52.5): "flat 10",
        ("12 avenue des Érables", "Étage 3 porte 1", 27.0): "flat 3, earlier",
        ("80 rue du Port", "Pavillon", 52.0): None,
        (None, None, None): None,
    }
    dwellings = [
        {
            "dwelling_id": i,
            "numero_dpe": "flat 0",
            "code_postal": "75011",
            "annee_construction": 1930,
        }
        | dict(zip(["adresse", "complement", "surface"], attributes))
        for i, attributes in enumerate(expected)
    ]
    portal_df = create_df(
        either_spark,
        "dpe_portal",
        [row | {"portal_row": i} for i, row in enumerate(rows)],
    )
    links_df = linkage.link_dwellings(
        create_df(either_spark, "dwellings", dwellings), portal_df
    )
    assert values(links_df, "dwelling_id", "matched_dpe") == list(
        enumerate(expected.values())
    )
