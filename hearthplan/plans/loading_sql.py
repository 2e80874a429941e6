"""DuckDB SQL equivalents of the loading jobs."""

from hearthplan.plans.common_sql import (
    COLUMN_NAMES,
    COLUMNS_SQL,
    CONVERSIONS,
    IMPORTED,
    IN_SCOPE,
    MAX_LENGTHS,
    EXCEEDS_MAX_LENGTH,
    converted,
    deduplicate_by_id,
    rank_by_gain,
    scored,
)

_SCOPED = f"(SELECT * FROM dpe_portal WHERE {IN_SCOPE})"
_LOADED_FROM_PORTAL = f"(SELECT * FROM {converted(deduplicate_by_id(_SCOPED, 'portal_row'))} WHERE NOT {EXCEEDS_MAX_LENGTH})"
_CONVERSION_FAILURE_COUNT = " + ".join(
    f"({name} IS NOT NULL AND {convert(name)} IS NULL)::INT"
    for name, convert in CONVERSIONS.items()
)


def _select_raw_and_converted(*columns: str) -> str:
    select_list = ", ".join(
        f"{name} AS {name}_text, {CONVERSIONS[name](name)} AS {name}"
        for name in columns
    )
    return f"SELECT import_row, {select_list} FROM dpe_staging"


EXTRACT_TO_PRIORITY_TABLE = rank_by_gain(scored(_LOADED_FROM_PORTAL))

FILTER_EXTRACT_SCOPE = f"SELECT * FROM {_SCOPED}"

PRUNE_EXTRACT_COLUMNS = f"SELECT {COLUMNS_SQL} FROM dpe_portal"

PREPARE_SCOPED_EXTRACT = f"SELECT {COLUMNS_SQL} FROM {_SCOPED}"

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^";]*)'
_PARSED_RECORDS = f"""(
WITH lines AS (
    SELECT file_name, line_no,
        if(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS line
    FROM dpe_file_lines
), split AS (
    SELECT *, [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ';', '{_CSV_FIELD_PATTERN};', 1)] AS fields
    FROM lines WHERE line <> '' AND regexp_full_match(line, '{_CSV_FIELD_PATTERN}(;{_CSV_FIELD_PATTERN})*')
), headers AS (
    SELECT file_name, line AS header,
        [if(name = 'cout_annuel', 'cout_total_5_usages', name) FOR name IN fields] AS names
    FROM split WHERE line_no = 1
)
SELECT file_name, line_no,
    {", ".join(f"nullif(fields[list_position(names, '{name}')], '') AS {name}" for name in COLUMN_NAMES)}
FROM split JOIN headers USING (file_name)
WHERE line <> header AND len(fields) = len(names)
)"""

LOAD_STAGING_TEXT = f"SELECT file_name, {COLUMNS_SQL} FROM {_PARSED_RECORDS}"

LOAD_DELIVERED_FILES = f"""
SELECT {COLUMNS_SQL} FROM {converted(deduplicate_by_id(_PARSED_RECORDS, "file_name, line_no"))} WHERE NOT {EXCEEDS_MAX_LENGTH}
"""

NUMBER_DUPLICATES = f"""
SELECT numero_dpe, row_number() OVER arrival AS numero_ligne, import_row, source_file,
    count(*) OVER (PARTITION BY numero_dpe) AS n_copies,
    {" OR ".join(f"({name} IS DISTINCT FROM first_value({name}) OVER arrival)" for name in COLUMN_NAMES[1:])}
        AS differs_from_first
FROM dpe_staging
WINDOW arrival AS (PARTITION BY numero_dpe ORDER BY import_row)
"""

DEDUPLICATE_BY_KEY = """
SELECT * FROM dpe_staging QUALIFY row_number() OVER (PARTITION BY numero_dpe ORDER BY import_row) = 1
"""

CONVERT_TO_TYPED = f"""
SELECT import_row, {COLUMNS_SQL}, values_lost FROM {converted(f"(SELECT *, {_CONVERSION_FAILURE_COUNT} AS values_lost FROM dpe_staging)")}
"""

CONVERT_EXPIRY_DATE = _select_raw_and_converted("date_fin_validite_dpe")

CONVERT_CONSTRUCTION_YEAR = _select_raw_and_converted("annee_construction")

CONVERT_DECIMAL_COMMA = _select_raw_and_converted(
    "surface_habitable_logement", "conso_5_usages_par_m2_ep", "cout_total_5_usages"
)

CHECK_PRIMARY_KEY = """
SELECT 'null_key' AS violation, count(*) AS n_rows, count(DISTINCT numero_dpe) AS n_keys
FROM dpe_staging WHERE numero_dpe IS NULL
UNION ALL
SELECT 'repeated_key', count(*), count(DISTINCT numero_dpe) FROM dpe_staging
WHERE numero_dpe IN (SELECT numero_dpe FROM dpe_staging GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'already_loaded', count(*), count(DISTINCT numero_dpe) FROM dpe_staging
WHERE numero_dpe IN (SELECT numero_dpe FROM dpe_final)
"""

CHECK_TEXT_LENGTHS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {limit} AS max_len, count(*) FILTER (length({name}) > {limit}) AS n_rows,
    max(length({name}))::INT AS longest FROM dpe_staging"""
    for name, limit in MAX_LENGTHS.items()
)

CREATE_TYPED_TABLE = f"SELECT {COLUMNS_SQL} FROM dpe_final"

INSERT_CLEAN_ROWS = f"""
SELECT {COLUMNS_SQL} FROM dpe_final
UNION ALL
SELECT * FROM {IMPORTED} ANTI JOIN dpe_final USING (numero_dpe)
"""

LOAD_TYPED_TABLE = f"SELECT * FROM {IMPORTED}"

DROP_STAGING = f"""
SELECT 'certificates' AS table_name, count(*) AS n_rows FROM {IMPORTED}
UNION ALL
SELECT 'rejected_rows', (SELECT count(*) FROM dpe_staging WHERE numero_dpe IS NULL) + count(*)
FROM {deduplicate_by_id("dpe_staging", "import_row")} WHERE {EXCEEDS_MAX_LENGTH}
UNION ALL
SELECT 'staging', 0
"""

APPEND_IMPORT_BATCHES = f"""
WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS rows_read FROM dpe_staging
    QUALIFY row_number() OVER (PARTITION BY source_file, numero_dpe ORDER BY import_row) = 1
), verdicts AS (
    SELECT source_file, rows_read, count(*) AS rows_kept, count(*) - count(numero_dpe) AS null_keys,
        count(*) FILTER (numero_dpe IN (SELECT numero_dpe FROM dpe_final)) AS known_keys,
        count(*) FILTER {EXCEEDS_MAX_LENGTH} AS too_long, null_keys + known_keys + too_long = 0 AS accepted
    FROM kept GROUP BY source_file, rows_read
), inserted AS (
    SELECT arg_min(source_file, import_row) AS source_file, numero_dpe
    FROM kept JOIN verdicts USING (source_file) WHERE accepted GROUP BY numero_dpe
)
SELECT verdicts.*, count(numero_dpe) AS rows_inserted FROM verdicts LEFT JOIN inserted USING (source_file) GROUP BY ALL
"""

MERGE_STAGING_INTO_FINAL = f"""
WITH incoming AS {IMPORTED}
SELECT incoming.*, CASE
    WHEN loaded.numero_dpe IS NULL THEN 'inserted'
    WHEN {" OR ".join(f"(incoming.{name} IS DISTINCT FROM loaded.{name})" for name in COLUMN_NAMES)} THEN 'updated'
    ELSE 'unchanged' END AS merge_action
FROM incoming LEFT JOIN dpe_final loaded ON incoming.numero_dpe = loaded.numero_dpe
UNION ALL
SELECT {COLUMNS_SQL}, 'untouched' FROM dpe_final ANTI JOIN incoming USING (numero_dpe)
"""
