"""DuckDB SQL equivalents of the scoring jobs."""

from hearthplan.plans.common_sql import (
    CANDIDATES,
    METRIC_COLUMNS_SQL,
    KPI_AGGREGATES,
    REPORTING_COLUMNS_SQL,
    IS_SCORABLE,
    SCORED,
    scored,
)

_SCORED_BY_SCENARIO = scored(
    "dpe_final, assumption_sets",
    "coalesce(cost_g, 800)",
    "coalesce(cost_f, 500)",
    "coalesce(rent, 18)",
    "coalesce(target_conso, 150)",
    "coalesce(price, 0.25)",
    "coalesce(bonus_g, 1.5)",
)

FILTER_SCORABLE = f"SELECT * FROM dpe_final WHERE {IS_SCORABLE}"

PROJECT_REPORTING_COLUMNS = f"SELECT {REPORTING_COLUMNS_SQL} FROM dpe_final"

RENOVATION_COST = f"SELECT numero_dpe, etiquette_dpe, surface_habitable_logement, cout_travaux FROM {SCORED}"

RENTAL_GAIN = (
    f"SELECT numero_dpe, surface_habitable_logement, gain_financier FROM {SCORED}"
)

ENERGY_GAIN = f"""
SELECT numero_dpe, surface_habitable_logement, conso_5_usages_par_m2_ep, gain_ecologique_euros FROM {SCORED}
"""

URGENCY_BONUS = f"""
SELECT numero_dpe, etiquette_dpe, if(etiquette_dpe = 'G', 1.5, 1)::DOUBLE AS urgency_bonus FROM {SCORED}
"""

PRIORITY_SCORE = f"SELECT numero_dpe, etiquette_dpe, conso_5_usages_par_m2_ep, score_priorite FROM {SCORED}"

PUBLISH_PRIORITY_VIEW = (
    f"SELECT {REPORTING_COLUMNS_SQL}, {METRIC_COLUMNS_SQL} FROM {SCORED}"
)

RESCORE_WITH_ASSUMPTIONS = f"SELECT {REPORTING_COLUMNS_SQL}, {METRIC_COLUMNS_SQL} FROM {scored('dpe_final', 700, 450, 20, 110, 0.2, 2)}"

SNAPSHOT_PRIORITY_VIEW = (
    f"SELECT code_departement_ban, {KPI_AGGREGATES} FROM {SCORED} GROUP BY ALL"
)

RANK_DWELLINGS = f"""
SELECT numero_dpe, code_departement_ban, score_priorite,
    rank() OVER (ORDER BY score_priorite DESC) AS overall_rank,
    rank() OVER (PARTITION BY code_departement_ban ORDER BY score_priorite DESC) AS department_rank,
    (rank() OVER (ORDER BY score_priorite) - 1) / count(*) OVER () AS share_below
FROM {SCORED}
"""

TOP_DWELLINGS_PER_COMMUNE = f"""
SELECT code_departement_ban, nom_commune_ban, row_number() OVER (
        PARTITION BY code_departement_ban, nom_commune_ban ORDER BY score_priorite DESC, numero_dpe
    )::INT AS pick_no, numero_dpe, score_priorite, cout_travaux
FROM {CANDIDATES} QUALIFY pick_no <= 10
"""

URGENCY_BONUS_INVERSIONS = f"""
WITH trials AS {scored("dpe_final, (VALUES (100), (150), (200)) bonuses(bonus_pct)", bonus="(bonus_pct / 100)")},
outranked AS (
    SELECT *, count(*) FILTER (etiquette_dpe = 'F') OVER (
        PARTITION BY bonus_pct, code_departement_ban ORDER BY score_priorite DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS f_above
    FROM trials WHERE etiquette_dpe IN ('F', 'G')
)
SELECT bonus_pct, code_departement_ban,
    count(*) FILTER (etiquette_dpe = 'F') AS n_f, count(*) FILTER (etiquette_dpe = 'G') AS n_g,
    sum(if(etiquette_dpe = 'G', f_above, 0))::BIGINT AS inverted_pairs,
    count(*) FILTER (etiquette_dpe = 'G' AND f_above > 0) AS g_outranked
FROM outranked GROUP BY ALL
"""

SCENARIO_KPIS = f"SELECT scenario_id, code_departement_ban, {KPI_AGGREGATES} FROM {_SCORED_BY_SCENARIO} GROUP BY ALL"

SCENARIO_RANK_STABILITY = f"""
SELECT numero_dpe, min(place) AS best_rank, max(place) AS worst_rank,
    count(*) FILTER (place <= ceil(n / 10)) AS times_in_top_tenth
FROM (
    SELECT numero_dpe, rank() OVER (PARTITION BY scenario_id ORDER BY score_priorite DESC) AS place,
        count(*) OVER (PARTITION BY scenario_id) AS n
    FROM {_SCORED_BY_SCENARIO}
    WHERE etiquette_dpe IN ('F', 'G') AND coalesce(cost_g, 800) > 0 AND coalesce(cost_f, 500) > 0
) GROUP BY ALL
"""
