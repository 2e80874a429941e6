"""DuckDB reference queries for the expected output of the dashboard jobs."""

from hearthplan.plans.common_sql import (
    METRIC_COLUMNS_SQL,
    IN_SCOPE,
    KPI_AGGREGATES,
    REPORTING_COLUMNS_SQL,
    SCORED,
    priority_table,
    rank_by_gain,
    scored,
)
from hearthplan.plans.loading_sql import MERGE_STAGING_INTO_FINAL

_KPI_CARDS = f"(SELECT {KPI_AGGREGATES} FROM {SCORED})"
_DEPARTMENT_FILTER = "code_departement_ban IN ('75', '92', '93')"


def _build_visuals_query(source: str) -> str:
    return f"""
SELECT CASE grouping(code_departement_ban, nom_commune_ban, code_postal_ban)
        WHEN 7 THEN 'cards' WHEN 3 THEN 'bars' WHEN 4 THEN 'table' WHEN 6 THEN 'map' END AS visual,
    code_departement_ban, nom_commune_ban, code_postal_ban, etiquette_dpe, {KPI_AGGREGATES}
FROM {source}
GROUP BY GROUPING SETS ((), (code_departement_ban, etiquette_dpe),
    (nom_commune_ban, code_postal_ban, etiquette_dpe), (code_postal_ban, etiquette_dpe))
"""


REFRESH_DASHBOARD = _build_visuals_query(SCORED)

RELOAD_TO_DASHBOARD = f"""
WITH merged AS (SELECT * FROM ({MERGE_STAGING_INTO_FINAL}) WHERE {IN_SCOPE})
SELECT 'initial' AS stage, * FROM ({_build_visuals_query(f"{SCORED} WHERE {IN_SCOPE}")})
UNION ALL SELECT 'merged', * FROM ({_build_visuals_query(scored("merged"))})
UNION ALL SELECT 'rescored', * FROM ({_build_visuals_query(scored("merged", 700, 450, 20, 110, 0.2, 2))})
"""

SLICE_BY_LABEL = f"SELECT {REPORTING_COLUMNS_SQL}, {METRIC_COLUMNS_SQL} FROM {SCORED} WHERE etiquette_dpe = 'G'"

SLICE_BY_DEPARTMENT = f"SELECT {REPORTING_COLUMNS_SQL}, {METRIC_COLUMNS_SQL} FROM {SCORED} WHERE {_DEPARTMENT_FILTER}"

KPI_DWELLING_COUNT = f"SELECT nombre_logements FROM {_KPI_CARDS}"

KPI_TOTAL_BUDGET = f"SELECT budget_total FROM {_KPI_CARDS}"

KPI_RENTAL_GAIN = f"SELECT gain_financier_total FROM {_KPI_CARDS}"

KPI_ENERGY_GAIN = f"SELECT gain_ecologique_total FROM {_KPI_CARDS}"

KPI_MEAN_SCORE = f"SELECT score_moyen FROM {_KPI_CARDS}"

SLICER_KPI_CUBE = f"""
SELECT grouping(etiquette_dpe) = 1 AS all_labels, grouping(code_departement_ban) = 1 AS all_departments,
    etiquette_dpe, code_departement_ban, {KPI_AGGREGATES}
FROM {SCORED} GROUP BY CUBE (etiquette_dpe, code_departement_ban)
"""

COUNT_BY_DEPARTMENT_LABEL = f"""
SELECT code_departement_ban, etiquette_dpe, count(*) AS nombre_logements FROM {SCORED} GROUP BY ALL
"""

COUNT_BY_POSTCODE_LABEL = f"""
SELECT code_postal_ban, etiquette_dpe, count(*) AS nombre_logements FROM {SCORED} GROUP BY ALL
"""

POSTCODE_MAP_BUBBLES = f"""
SELECT code_postal_ban, etiquette_dpe, nombre_logements, avg(centre.x_m) AS x_m, avg(centre.y_m) AS y_m
FROM ({COUNT_BY_POSTCODE_LABEL})
LEFT JOIN communes ON list_contains(codes_postaux, code_postal_ban) AND centre.x_m + centre.y_m IS NOT NULL
GROUP BY ALL
"""

PRIORITY_TABLE = f"SELECT * FROM {priority_table(SCORED)}"

PRIORITY_TABLE_BY_GAIN = rank_by_gain(SCORED)

SLICED_PRIORITY_TABLE = rank_by_gain(
    f"(SELECT * FROM {SCORED} WHERE etiquette_dpe = 'G' AND {_DEPARTMENT_FILTER})"
)

PRIORITY_TABLE_BY_SCORE = f"""
SELECT nom_commune_ban, code_postal_ban, etiquette_dpe, score_moyen, budget_total, gain_financier_total,
    rank() OVER (ORDER BY points * 100000000000000000000 // nombre_logements DESC) AS score_rank,
    rank() OVER (ORDER BY round(gain_financier_total, 2) DESC) AS gain_rank
FROM (
    SELECT nom_commune_ban, code_postal_ban, etiquette_dpe, {KPI_AGGREGATES},
        sum(round(score_priorite * 10000)::HUGEINT) AS points
    FROM {SCORED} GROUP BY ALL
) ORDER BY score_rank
"""
