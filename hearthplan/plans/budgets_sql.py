"""DuckDB reference queries for the budget jobs that have a unique correct result."""

from hearthplan.plans.common_sql import CANDIDATES, total


def _select_within_budget(order_by: str) -> str:
    return f"""(SELECT *, row_number() OVER queue AS pick_no, sum(cost) OVER queue AS spent FROM {CANDIDATES}
    WINDOW queue AS (ORDER BY {order_by}) QUALIFY spent * 10 <= sum(cost) OVER ())"""


BUDGET_SELECTION_BY_SCORE = f"""
SELECT numero_dpe, pick_no, score_priorite, cost::DOUBLE AS cout_travaux, spent::DOUBLE AS cumulative_cost
FROM {_select_within_budget("score_priorite DESC, numero_dpe")}
"""

BUDGET_MAX_DWELLINGS = f"""
SELECT numero_dpe, etiquette_dpe, pick_no, cost::DOUBLE AS cout_travaux, spent::DOUBLE AS cumulative_cost
FROM {_select_within_budget("cost, etiquette_dpe DESC, numero_dpe")}
"""

BUDGET_RETURN_CURVE = f"""
WITH strategies(strategy) AS (VALUES ('score'), ('rent'), ('cheapest')), queued AS (
    SELECT *, sum(cost) OVER (PARTITION BY strategy) AS whole, sum(cost) OVER (
        PARTITION BY strategy ORDER BY CASE strategy WHEN 'score' THEN -score_priorite
            WHEN 'rent' THEN -surface_habitable_logement ELSE cost END, numero_dpe) AS spent
    FROM {CANDIDATES}, strategies
)
SELECT strategies.strategy, pct::INT AS budget_pct, count(numero_dpe) AS nombre_logements,
    count(*) FILTER (etiquette_dpe = 'G') AS n_g, coalesce(sum(cost), 0)::DOUBLE AS budget_total,
    coalesce({total("gain_financier")}, 0) AS gain_financier_total,
    coalesce({total("gain_ecologique_euros")}, 0) AS gain_ecologique_total
FROM strategies JOIN range(1, 101) percents(pct) ON true
LEFT JOIN queued ON queued.strategy = strategies.strategy AND spent * 100 <= whole * pct
GROUP BY ALL
"""

QUARTERLY_WORKS_SCHEDULE = f"""
SELECT numero_dpe, code_departement_ban, spent::DOUBLE AS cumulative_cost,
    (DATE '2026-01-01' + to_months(3 * len([k FOR k IN range(1, 9) IF spent * 8 > whole * k])::INT))::DATE
        AS quarter_start
FROM (
    SELECT *, sum(cost) OVER department AS whole,
        sum(cost) OVER (department ORDER BY etiquette_dpe DESC, score_priorite DESC, numero_dpe) AS spent
    FROM {CANDIDATES} WINDOW department AS (PARTITION BY code_departement_ban)
)
"""

LANDLORD_BUDGET_PLANS = f"""
WITH RECURSIVE queue AS (
    SELECT dwelling_id, landlord_id, cost, sum(cost) OVER (PARTITION BY landlord_id) AS whole,
        row_number() OVER (PARTITION BY landlord_id ORDER BY score_priorite DESC, dwelling_id) AS place
    FROM dwellings JOIN {CANDIDATES} USING (numero_dpe)
), walk AS (
    SELECT DISTINCT landlord_id, 0::BIGINT AS place, 0::BIGINT AS pick_no, 0::DECIMAL(38, 2) AS spent FROM queue
    UNION ALL
    SELECT landlord_id, min(queue.place), pick_no + 1, spent + arg_min(cost, queue.place)
    FROM walk JOIN queue USING (landlord_id)
    WHERE queue.place > walk.place AND (spent + cost) * 10 <= whole
    GROUP BY landlord_id, pick_no, spent
)
SELECT dwelling_id, landlord_id, pick_no, cost::DOUBLE AS cout_travaux, spent::DOUBLE AS cumulative_cost
FROM walk JOIN queue USING (landlord_id, place)
"""
