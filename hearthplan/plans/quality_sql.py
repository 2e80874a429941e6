"""DuckDB SQL equivalents of the data quality reports."""

from hearthplan.plans.common_sql import (
    COLUMN_NAMES,
    CONVERSIONS,
    IN_SCOPE,
    MAX_LENGTHS,
    IS_SCORABLE,
    EXCEEDS_MAX_LENGTH,
    converted,
    total,
)


def _cost_for_label(label_column: str) -> str:
    rate = f"CASE {label_column} WHEN 'F' THEN 500 WHEN 'G' THEN 800 END"
    return f"CASE WHEN {IS_SCORABLE} THEN surface_habitable_logement * {rate} END"


def _to_numeric_measure(column: str) -> str:
    if column in MAX_LENGTHS:
        return f"length({column})::DOUBLE"
    return (
        f"({column} - DATE '1970-01-01')::DOUBLE"
        if column.startswith("date")
        else f"{column}::DOUBLE"
    )


def _normalize_name(column: str) -> str:
    return rf"trim(regexp_replace(lower(strip_accents({column})), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g'))"


CONVERSION_FAILURE_REPORT = " UNION ALL ".join(f"""
SELECT source_file, '{name}' AS column_name, count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (sound) AS n_converted, count(*) FILTER (NOT missing AND NOT sound) AS n_failed,
    first(raw ORDER BY copies DESC, raw) FILTER (NOT missing AND NOT sound) AS commonest_failure
FROM (
    SELECT source_file, {name} AS raw, coalesce(trim({name}, ' '), '') = '' AS missing,
        {convert(name)} IS NOT NULL AS sound, count(*) OVER (PARTITION BY source_file, {name}) AS copies
    FROM dpe_staging
) GROUP BY source_file
""" for name, convert in CONVERSIONS.items())

CONFLICTING_DUPLICATES = f"""
WITH versions AS (
    SELECT numero_dpe, count(*) AS n_rows, count(DISTINCT [{", ".join(COLUMN_NAMES[1:])}]) AS n_versions,
        concat_ws(',', {", ".join(f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in COLUMN_NAMES[1:])})
            AS differing_columns
    FROM dpe_staging GROUP BY numero_dpe
), costs AS (
    SELECT numero_dpe, min({_cost_for_label("etiquette_dpe")}) AS cost_min, max({_cost_for_label("etiquette_dpe")}) AS cost_max
    FROM {converted("dpe_staging")} GROUP BY numero_dpe
)
SELECT * FROM versions JOIN costs USING (numero_dpe) WHERE n_versions > 1
"""

LOAD_RECONCILIATION = f"""
SELECT code_departement_ban, outcome, count(*) AS n_rows
FROM (
    SELECT code_departement_ban, CASE
        WHEN {IN_SCOPE} IS NOT TRUE THEN 'out_of_scope'
        WHEN numero_dpe IS NULL THEN 'null_id'
        WHEN portal_row > min(portal_row) OVER (PARTITION BY numero_dpe, {IN_SCOPE}) THEN 'duplicate'
        WHEN {EXCEEDS_MAX_LENGTH} THEN 'too_long'
        WHEN (surface_habitable_logement > 0) IS NOT TRUE THEN 'no_area'
        WHEN conso_5_usages_par_m2_ep IS NULL THEN 'no_consumption'
        ELSE 'scored' END AS outcome
    FROM {converted("dpe_portal")}
) GROUP BY ALL
"""

PROFILE_TYPED_TABLE = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
    min({_to_numeric_measure(name)}) AS min_value, median({_to_numeric_measure(name)}) AS median_value, max({_to_numeric_measure(name)}) AS max_value
FROM dpe_final
""" for name in COLUMN_NAMES)

LABEL_GRID_CHECK = f"""
SELECT etiquette_dpe, derived_label, count(*) AS nombre_logements,
    {total(_cost_for_label("etiquette_dpe"))} AS budget_stated, {total(_cost_for_label("derived_label"))} AS budget_derived
FROM (
    SELECT *, conso_5_usages_par_m2_ep AS kwh, CASE
        WHEN kwh > 420 THEN 'G' WHEN kwh >= 330 THEN 'F' WHEN kwh >= 250 THEN 'E' WHEN kwh >= 180 THEN 'D'
        WHEN kwh >= 110 THEN 'C' WHEN kwh >= 70 THEN 'B' WHEN kwh < 70 THEN 'A' END AS derived_label
    FROM dpe_final
) GROUP BY ALL
"""

OUTLIER_CERTIFICATES = """
WITH amounts AS (
    SELECT * FROM dpe_final UNPIVOT (observed FOR column_name IN
        (surface_habitable_logement, conso_5_usages_par_m2_ep, cout_total_5_usages))
), placed AS (
    SELECT *, row_number() OVER (peers ORDER BY observed) AS place, count(*) OVER peers AS n
    FROM amounts WINDOW peers AS (PARTITION BY type_batiment, etiquette_dpe, column_name)
)
SELECT numero_dpe, column_name, observed,
    max(if(place = ceil(n / 4), observed, NULL)) OVER peers AS q1,
    max(if(place = ceil(3 * n / 4), observed, NULL)) OVER peers AS q3
FROM placed WINDOW peers AS (PARTITION BY type_batiment, etiquette_dpe, column_name)
QUALIFY observed < q1 - 3 * (q3 - q1) - 0.000001 OR observed > q3 + 3 * (q3 - q1) + 0.000001
"""

LOCATION_AUDIT = """
WITH register AS (SELECT nom_commune, code_departement, unnest(codes_postaux) AS postcode FROM communes)
SELECT * FROM (
    SELECT numero_dpe, nom_commune_ban, code_postal_ban, code_departement_ban, CASE
        WHEN (nom_commune_ban <> '' AND code_postal_ban <> '' AND code_departement_ban <> '') IS NOT TRUE
            THEN 'missing'
        WHEN NOT EXISTS (FROM register WHERE postcode = code_postal_ban) THEN 'unknown_postcode'
        WHEN NOT EXISTS (FROM register WHERE postcode = code_postal_ban AND code_departement = code_departement_ban)
            THEN 'wrong_department'
        WHEN NOT EXISTS (FROM register WHERE postcode = code_postal_ban AND code_departement = code_departement_ban
            AND nom_commune = nom_commune_ban) THEN 'wrong_name' END AS fault
    FROM dpe_final
) WHERE fault IS NOT NULL
"""

# DuckDB computes edit distance on bytes, so each pair of names is first re-encoded with one byte per character.
RESOLVE_COMMUNE_NAMES = f"""
WITH spellings AS (
    SELECT nom_commune_ban, code_postal_ban, count(*) AS nombre_logements FROM dpe_final GROUP BY ALL
), pairs AS (
    SELECT nom_commune_ban, code_postal_ban, code_insee,
        regexp_extract_all({_normalize_name("nom_commune_ban")}, '.') AS spelt,
        regexp_extract_all({_normalize_name("nom_commune")}, '.') AS official
    FROM spellings JOIN (SELECT *, unnest(codes_postaux) AS code_postal_ban FROM communes) USING (code_postal_ban)
), distances AS (
    SELECT nom_commune_ban, code_postal_ban, code_insee, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN spelt], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN official], ''))::INT AS edit_distance
    FROM (SELECT *, list_distinct(spelt || official) AS alphabet FROM pairs)
), nearest AS (
    SELECT * FROM distances WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY nom_commune_ban, code_postal_ban ORDER BY edit_distance, code_insee) = 1
)
SELECT * FROM spellings LEFT JOIN nearest USING (nom_commune_ban, code_postal_ban)
"""

DANGLING_LINKS = " UNION ALL ".join(
    f"""
SELECT '{child_table}.{foreign_key}' AS link, '{parent_table}' AS target, count(*) AS n_rows, count(*) - count(named) AS n_null,
    count(named) FILTER (NOT known) AS n_dangling, count(DISTINCT named) FILTER (NOT known) AS n_unknown_keys
FROM (SELECT {foreign_key} AS named, EXISTS (FROM {parent_table} other WHERE other.{parent_key} = own.{foreign_key}) AS known FROM {child_table} own)
"""
    for child_table, foreign_key, parent_table, parent_key in [
        ("dwellings", "numero_dpe", "dpe_final", "numero_dpe"),
        ("leases", "dwelling_id", "dwellings", "dwelling_id"),
        ("renovations", "numero_dpe", "dpe_final", "numero_dpe"),
        ("dpe_portal", "numero_dpe_remplace", "dpe_portal", "numero_dpe"),
        ("dpe_portal", "code_insee_ban", "communes", "code_insee"),
    ]
)
