"""SQL fragments shared by the DuckDB reference queries.

The queries are deliberately naive and use none of the library's code or constants, so that a bug
in a job is not reproduced in the query it is tested against.
"""

COLUMNS_SQL = """numero_dpe, date_fin_validite_dpe, etiquette_dpe, type_batiment, annee_construction,
    surface_habitable_logement, nom_commune_ban, code_postal_ban, code_departement_ban,
    conso_5_usages_par_m2_ep, cout_total_5_usages"""
COLUMN_NAMES = [name.strip() for name in COLUMNS_SQL.split(",")]

REPORTING_COLUMNS_SQL = """numero_dpe, nom_commune_ban, code_postal_ban, code_departement_ban, etiquette_dpe,
    surface_habitable_logement, conso_5_usages_par_m2_ep"""

MAX_LENGTHS = {
    "numero_dpe": 50,
    "etiquette_dpe": 10,
    "type_batiment": 50,
    "nom_commune_ban": 100,
    "code_postal_ban": 10,
    "code_departement_ban": 10,
}
EXCEEDS_MAX_LENGTH = (
    "("
    + " OR ".join(
        f"coalesce(length({name}), 0) > {limit}" for name, limit in MAX_LENGTHS.items()
    )
    + ")"
)

IN_SCOPE = """(etiquette_dpe IN ('F', 'G')
    AND code_departement_ban IN ('75', '77', '78', '91', '92', '93', '94', '95'))"""
HAS_VALID_LABEL = "etiquette_dpe IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')"
IS_SCORABLE = (
    "(surface_habitable_logement > 0 AND conso_5_usages_par_m2_ep IS NOT NULL)"
)


def as_date(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} *')
        AND {text} NOT LIKE '%/0000%' THEN try_strptime(trim({text}, ' '), '%d/%m/%Y')::DATE END"""


def as_year(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast({text} AS SMALLINT) END"


def as_amount(text: str) -> str:
    number = f"try_cast(replace({text}, ',', '.') AS DOUBLE)"
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite({number}) THEN {number} END"""


CONVERSIONS = {
    "date_fin_validite_dpe": as_date,
    "annee_construction": as_year,
    "surface_habitable_logement": as_amount,
    "conso_5_usages_par_m2_ep": as_amount,
    "cout_total_5_usages": as_amount,
}


def converted(source: str) -> str:
    replacements = ", ".join(
        f"{convert(name)} AS {name}" for name, convert in CONVERSIONS.items()
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {source})"


def deduplicate_by_id(source: str, order_by: str) -> str:
    return f"""(SELECT * FROM {source} WHERE numero_dpe IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY numero_dpe ORDER BY {order_by}) = 1)"""


def round_to_four_places(value: str) -> str:
    return f"round(({value})::DECIMAL(38, 10), 4)::DOUBLE"


def total(amount: str) -> str:
    return f"sum(({amount})::DECIMAL(38, 6))::DOUBLE"


def scored(
    source: str,
    cost_g=800,
    cost_f=500,
    rent=18,
    target_consumption=150,
    energy_price=0.25,
    bonus=1.5,
) -> str:
    """Build a subquery that selects the scorable rows of ``source`` with all their columns plus the four metrics."""
    area = "surface_habitable_logement"
    gains = "(gain_financier + gain_ecologique_euros)"
    score = f"""CASE WHEN etiquette_dpe = 'G' THEN {gains} * {bonus} / nullif({area} * {cost_g}, 0)
        ELSE {gains} / nullif({area} * {cost_f}, 0) END"""
    return f"""(SELECT *,
        {area} * CASE etiquette_dpe WHEN 'F' THEN {cost_f} WHEN 'G' THEN {cost_g} END AS cout_travaux,
        {area} * {rent} * 12 AS gain_financier,
        (conso_5_usages_par_m2_ep - {target_consumption}) * {area} * {energy_price} AS gain_ecologique_euros,
        {round_to_four_places(score)} AS score_priorite
    FROM {source} WHERE {IS_SCORABLE})"""


def priority_table(source: str) -> str:
    return f"""(SELECT nom_commune_ban, code_postal_ban, etiquette_dpe, {MEAN_SCORE} AS score_moyen,
        {total("cout_travaux")} AS budget_total, {total("gain_financier")} AS gain_financier_total
    FROM {source} GROUP BY ALL)"""


def rank_by_gain(source: str) -> str:
    return f"""SELECT *, rank() OVER (ORDER BY round(gain_financier_total, 2) DESC) AS gain_rank
    FROM {priority_table(source)} ORDER BY gain_rank"""


MEAN_SCORE = f"{total('score_priorite')} / nullif(count(score_priorite), 0)"
METRIC_COLUMNS_SQL = (
    "cout_travaux, gain_financier, gain_ecologique_euros, score_priorite"
)
KPI_AGGREGATES = f"""count(gain_financier) AS nombre_logements, {total("cout_travaux")} AS budget_total,
    {total("gain_financier")} AS gain_financier_total, {total("gain_ecologique_euros")} AS gain_ecologique_total,
    {MEAN_SCORE} AS score_moyen"""

SCORED = scored("dpe_final")
CANDIDATES = f"""(SELECT *, round(cout_travaux::DECIMAL(30, 8), 2) AS cost
    FROM {SCORED} WHERE etiquette_dpe IN ('F', 'G'))"""
CERTIFICATES = deduplicate_by_id("dpe_portal", "portal_row")
IMPORTED = f"(SELECT {COLUMNS_SQL} FROM {converted(deduplicate_by_id('dpe_staging', 'import_row'))} WHERE NOT {EXCEEDS_MAX_LENGTH})"
