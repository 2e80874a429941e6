"""Test the pipeline from staging text to the dashboard against hand-calculated values."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hearthplan import Assumptions
from hearthplan.analysis import dashboard, priorities
from hearthplan.functions.conversion import parse_amount, parse_date, parse_year
from hearthplan.functions.numbers import fraction_sort_key
from hearthplan.loading import cleaning
from hearthplan.schema import CERTIFICATE_COLUMNS, METRIC_COLUMNS, ID, SCORE
from tests.support import values
from tests.tables import certificate, create_df

# Synthetic staging rows, some deliberately malformed. An empty field is null.
STAGING_CSV = """\
R01;31/12/2031;G;appartement;1930;50;Paris;75011;75;450;1800,5
R01;31/12/2031;G;appartement;1930;50;Paris;75011;75;450;1800,5
R02;1/2/2032;F;appartement;1965;50;Paris;75011;75;420;1500
R02;5/2/2032;F;appartement;1965;99;Paris;75011;75;420;1500
R03;31/02/2031;F;appartement;inconnue;45,5;Paris;75011;75;380,1;1 234,5
R04;2031-12-31;G;maison;40000;20;Créteil;94000;94;600;
R05;;F;maison;1975.0;30;;02100;02;120;900.25
R06;15/06/2033;E;maison;1980;40;Créteil;94000;94;300;1100
R07;15/06/2033;;appartement;1980;10;Créteil;94000;94;400;500
R08;15/06/2033;G;maison;1900;100;Paris;75018;75;450;3600
R09;15/06/2033;F;appartement;1950;0;Paris;75018;75;400;700
R10;15/06/2033;G;appartement;1950;-12,5;Paris;75018;75;500;700
R11;15/06/2033;F;appartement;1950;NaN;Meaux;77100;77;400;700
R12;15/06/2033;G;appartement;1950;35;Meaux;77100;77;;700"""

EXPECTED_FIGURES = {
    "R01": (40000, 10800, 3750, 0.5456),
    "R02": (25000, 10800, 3375, 0.567),
    "R03": (22750, 9828, 2617.3875, 0.5471),
    "R04": (16000, 4320, 2250, 0.6159),
    "R05": (15000, 6480, -225, 0.417),
    "R06": (None, 8640, 1500, 0.507),
    "R07": (None, 2160, 625, 0.557),
    "R08": (80000, 21600, 7500, 0.5456),
}


@pytest.fixture
def scored(spark):
    rows = [
        {name: text or None for name, text in zip(CERTIFICATE_COLUMNS, line.split(";"))}
        | {"import_row": i}
        for i, line in enumerate(STAGING_CSV.splitlines())
    ]
    deduplicated_df = cleaning.deduplicate_keep_first(
        create_df(spark, "dpe_staging", rows), "import_row"
    )
    return priorities.scored(cleaning.convert_types(deduplicated_df))


def test_metrics_per_dwelling(scored):
    actual = {
        numero_dpe: tuple(metrics)
        for numero_dpe, *metrics in values(scored, ID, *METRIC_COLUMNS)
    }
    assert actual == {
        numero_dpe: pytest.approx(metrics, abs=1e-9)
        for numero_dpe, metrics in EXPECTED_FIGURES.items()
    }


def test_kpis_for_full_and_empty_selections(scored):
    assert tuple(dashboard.aggregate_kpis(scored).first()) == (
        8,
        198750,
        74628,
        21392.3875,
        0.537775,
    )
    empty_df = dashboard.apply_filters(
        scored, dashboard.FilterSelection(labels=["G"], departments=["02"])
    )
    assert tuple(dashboard.aggregate_kpis(empty_df).first()) == (
        0,
        None,
        None,
        None,
        None,
    )


def test_priority_table_order_differs_by_gain_and_score(scored):
    assert dashboard.priority_table_by_gain(scored).first()[:3] == (
        "Paris",
        "75018",
        "G",
    )
    assert dashboard.priority_table_by_score(scored).first()[:3] == (
        "Créteil",
        "94000",
        "G",
    )


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            parse_date,
            {
                "1/2/2031": date(2031, 2, 1),
                " 29/02/2032 ": date(2032, 2, 29),
                "10/10/1582": date(1582, 10, 10),
            },
            [
                "31/02/2031",
                "29/02/1900",
                "1/13/2031",
                "0/1/2031",
                "1/1/0000",
                "2031-12-31",
                "31/12/31",
                "1/2/2031 9",
            ],
        ),
        (
            parse_year,
            {"1975": 1975, " +007 ": 7, "-32768": -32768, "0" * 30 + "32767": 32767},
            [
                "32768",
                "1975.0",
                "1e3",
                "avant 1948",
                "1975\n",
                "\t1975",
                "１９７５",
                "+",
            ],
        ),
        (
            parse_amount,
            {
                "45,5": 45.5,
                "12.": 12.0,
                ",5": 0.5,
                "4,5E+01": 45.0,
                " -3 ": -3.0,
                "1e-999": 0.0,
            },
            [
                "1 234,5",
                "1.234,5",
                "45 m²",
                "NaN",
                "inf",
                "1e999",
                "12d",
                "0x1p3",
                ".",
                "1e",
                "\xa05",
            ],
        ),
    ],
)
def test_parsers_convert_valid_text_and_return_null_otherwise(
    spark, parse, accepted, refused
):
    expected = accepted | dict.fromkeys([*refused, "", " ", None])
    text_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(text_df.select("text", parse(F.col("text"))).collect()) == expected


def test_score_rounding_matches_exact_arithmetic(spark):
    consumptions = [Decimal(tenths) / 10 for tenths in [*range(-9000, 12000), 999_991]]
    rows = [
        certificate(f"{label} {kwh}", label=label, conso=float(kwh))
        for kwh in consumptions
        for label in "FG"
    ]
    for numero_dpe, score in values(
        priorities.scored(create_df(spark, "dpe_final", rows)), ID, SCORE
    ):
        label, consumption = numero_dpe.split()
        exact_score = (
            (Decimal(consumption) + 714)
            / 2000
            * (Decimal(15) / 16 if label == "G" else 1)
        )
        assert score == float(exact_score.quantize(Decimal("0.0001"), ROUND_HALF_UP))


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    scale = 10**12
    fractions = [
        (5456 * scale + 1, scale),
        (5456 * (scale + 1) + 1, scale + 1),
        (-7, 2),
        (-10, 3),
        (1, 3),
        (2, 6),
    ]
    keyed_df = spark.createDataFrame(fractions, "top long, bottom long").select(
        "*", fraction_sort_key("top", "bottom")
    )
    keys = {
        (Fraction(numerator, denominator), key)
        for numerator, denominator, key in keyed_df.collect()
    }
    assert len(keys) == 5
    assert [key for _, key in sorted(keys)] == sorted({key for _, key in keys})


@pytest.mark.parametrize(
    "unusable", [{"cost_f": 0}, {"cost_g": -800}, {"rent": float("nan")}]
)
def test_invalid_assumptions_are_rejected(unusable):
    with pytest.raises(ValueError):
        Assumptions(**unusable)
