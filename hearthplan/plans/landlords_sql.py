"""DuckDB reference queries for the expected output of the landlord jobs."""

from hearthplan.plans.common_sql import (
    CANDIDATES,
    CERTIFICATES,
    KPI_AGGREGATES,
    SCORED,
    converted,
    round_to_four_places,
    scored,
    total,
)

_ACTIVE_LEASES = """(SELECT * FROM leases
    WHERE start_date <= DATE '2026-01-01' AND (end_date IS NULL OR end_date >= DATE '2026-01-01'))"""
_DISTINCT_RENOVATIONS = "(SELECT DISTINCT * FROM renovations)"
_FIRST_RENOVATION_DATES = """(SELECT numero_dpe, make_timestamp(min(epoch_us(completed_at)))::DATE AS renovated_on
    FROM renovations GROUP BY ALL)"""
_WEIGHTED_GAIN = (
    "(gain_financier + gain_ecologique_euros) * if(etiquette_dpe = 'G', 1.5, 1)"
)

LANDLORD_PORTFOLIO_KPIS = f"""
SELECT landlord_id, count(*) AS n_owned,
    count(*) FILTER (numero_dpe IN (SELECT numero_dpe FROM dpe_final)) AS n_matched, {KPI_AGGREGATES}
FROM dwellings LEFT JOIN {SCORED} USING (numero_dpe) GROUP BY ALL
"""

BUILDING_PRIORITIES = f"""
SELECT *, rank() OVER (PARTITION BY landlord_id ORDER BY building_score DESC) AS landlord_rank
FROM (
    SELECT landlord_id, building_id, count(*) AS n_owned, count(cout_travaux) AS n_to_renovate,
        {total("cout_travaux")} AS budget_total,
        {round_to_four_places(f"sum({_WEIGHTED_GAIN}) / sum(cout_travaux)")} AS building_score
    FROM dwellings LEFT JOIN {CANDIDATES} USING (numero_dpe)
    WHERE building_id IS NOT NULL GROUP BY ALL HAVING n_to_renovate > 0
)
"""

VACANCY_ROADMAP = f"""
WITH homes AS (
    SELECT dwelling_id, landlord_id, etiquette_dpe, score_priorite, count(lease_id) = 0 AS vacant, CASE
        WHEN count(lease_id) = 0 THEN DATE '2026-01-01'
        WHEN NOT bool_or(end_date IS NULL) THEN max(end_date) + 1 END AS free_from
    FROM dwellings JOIN {CANDIDATES} USING (numero_dpe) LEFT JOIN {_ACTIVE_LEASES} USING (dwelling_id)
    GROUP BY ALL
)
SELECT dwelling_id, landlord_id, free_from, CASE
        WHEN etiquette_dpe = 'G' AND vacant THEN 1
        WHEN etiquette_dpe = 'G' AND free_from <= DATE '2026-07-01' THEN 2
        WHEN etiquette_dpe = 'F' AND free_from < DATE '2028-01-01' THEN 3 ELSE 4 END AS tier,
    row_number() OVER (PARTITION BY landlord_id ORDER BY tier, score_priorite DESC, dwelling_id) AS pick_no
FROM homes
"""

STRANDED_RENT_BY_MONTH = """
WITH days AS (SELECT DATE '2025-01-01' + n::INT AS today FROM range(365) numbers(n)), daily AS (
    SELECT dwelling_id, landlord_id, surface_habitable_logement AS area, today, NOT EXISTS (
        FROM leases WHERE leases.dwelling_id = dwellings.dwelling_id
            AND start_date <= today AND coalesce(end_date, today) >= today) AS vacant
    FROM dwellings JOIN dpe_final USING (numero_dpe), days
    WHERE etiquette_dpe = 'G' AND surface_habitable_logement > 0
)
SELECT landlord_id, date_trunc('month', today)::DATE AS month_start,
    count(DISTINCT dwelling_id) FILTER (vacant) AS n_empty, count(*) FILTER (vacant) AS empty_days,
    sum(if(vacant, area, 0)::DECIMAL(38, 6))::DOUBLE * 18 / count(DISTINCT today) AS lost_rent
FROM daily GROUP BY ALL
"""

LEASES_STARTED_UNDER_BAN = f"""
SELECT DISTINCT lease_id, dwelling_id, landlord_id, start_date, monthly_rent, renovated_on
FROM leases JOIN dwellings USING (dwelling_id) JOIN dpe_final USING (numero_dpe)
LEFT JOIN {_FIRST_RENOVATION_DATES} USING (numero_dpe)
WHERE start_date >= CASE etiquette_dpe WHEN 'G' THEN DATE '2025-01-01' WHEN 'F' THEN DATE '2028-01-01' END
    AND coalesce(end_date >= start_date, true) AND coalesce(renovated_on > start_date, true)
"""

CALIBRATE_WORKS_COST = f"""
WITH rates AS (
    SELECT etiquette_avant, type_batiment AS kind, count(*) AS works, median(invoiced_eur / surface) AS median_rate
    FROM {_DISTINCT_RENOVATIONS} WHERE surface > 0 AND invoiced_eur > 0 GROUP BY ALL
)
SELECT etiquette_dpe, type_batiment, count(*) AS nombre_logements, coalesce(works, 0) AS n_works, median_rate,
    {total("cout_travaux")} AS budget_assumed,
    coalesce({total("surface_habitable_logement")} * median_rate, budget_assumed) AS budget_revised
FROM {CANDIDATES} LEFT JOIN rates ON etiquette_avant = etiquette_dpe AND kind IS NOT DISTINCT FROM type_batiment
GROUP BY etiquette_dpe, type_batiment, works, median_rate
"""

CALIBRATE_RENT = f"""
WITH taken AS (
    SELECT * FROM {_ACTIVE_LEASES} JOIN dwellings USING (dwelling_id) WHERE monthly_rent > 0 AND surface > 0
    QUALIFY row_number() OVER (PARTITION BY dwelling_id ORDER BY start_date DESC, lease_id DESC) = 1
), rents AS (
    SELECT code_postal, count(*) AS lettings, sum(monthly_rent) / sum(surface) AS local_rent FROM taken GROUP BY ALL
)
SELECT code_postal_ban, coalesce(lettings, 0) AS n_leases, local_rent, {total("gain_financier")} AS gain_assumed,
    coalesce({total("surface_habitable_logement")} * local_rent * 12, gain_assumed) AS gain_revised
FROM {SCORED} LEFT JOIN rents ON code_postal = code_postal_ban
GROUP BY code_postal_ban, lettings, local_rent
"""

_WITH_CALIBRATED_RATES = f"""(
    SELECT stock.*, median_rate, local_rent FROM dpe_final stock
    JOIN ({CALIBRATE_WORKS_COST}) rates
        ON rates.etiquette_dpe = stock.etiquette_dpe AND rates.type_batiment IS NOT DISTINCT FROM stock.type_batiment
    LEFT JOIN ({CALIBRATE_RENT}) USING (code_postal_ban))"""
_RESCORED = scored(
    _WITH_CALIBRATED_RATES,
    "coalesce(median_rate, 800)",
    "coalesce(median_rate, 500)",
    "coalesce(local_rent, 18)",
)

CALIBRATED_PRIORITIES = f"""
SELECT numero_dpe, median_rate, local_rent, cout_travaux, gain_financier, score_priorite, score_assumed
FROM {_RESCORED} JOIN (SELECT numero_dpe, score_priorite AS score_assumed FROM {SCORED}) USING (numero_dpe)
"""

RENOVATION_OUTCOMES = f"""
WITH done AS (
    SELECT numero_dpe, count(*) AS n_works, {total("invoiced_eur")} AS invoiced_total,
        first(conso_apres ORDER BY completed_at DESC NULLS LAST, work_id DESC)
            FILTER (conso_apres IS NOT NULL) AS conso_apres
    FROM {_DISTINCT_RENOVATIONS} GROUP BY ALL
)
SELECT numero_dpe, n_works, cout_travaux, invoiced_total, conso_apres, gain_ecologique_euros AS saving_expected,
    (conso_5_usages_par_m2_ep - conso_apres) * surface_habitable_logement * 0.25 AS saving_achieved,
    conso_apres <= 150 AS on_target
FROM {CANDIDATES} JOIN done USING (numero_dpe)
"""

BACKLOG_BY_MONTH = f"""
WITH months AS (SELECT (DATE '2023-01-01' + to_months(n::INT))::DATE AS month_start FROM range(36) numbers(n))
SELECT code_departement_ban, month_start,
    count(*) FILTER (renovated_on BETWEEN month_start AND last_day(month_start)) AS n_renovated,
    count(*) FILTER (coalesce(renovated_on > last_day(month_start), true)) AS n_remaining,
    {total("if(renovated_on <= last_day(month_start), 0, cout_travaux)")} AS budget_remaining
FROM {CANDIDATES} LEFT JOIN {_FIRST_RENOVATION_DATES} USING (numero_dpe), months
GROUP BY ALL
"""

PORTFOLIO_LETTING_REGISTER = f"""
WITH RECURSIVE fed AS (
    SELECT * FROM dpe_feed WHERE numero_dpe IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY numero_dpe ORDER BY changed_at DESC, message_id DESC) = 1
), known(id, label, expiry, replaces) AS (
    SELECT numero_dpe, etiquette_dpe, date_fin_validite_dpe, numero_dpe_remplace FROM fed WHERE NOT withdrawn
    UNION ALL
    SELECT numero_dpe, etiquette_dpe, date_fin_validite_dpe, NULL FROM dpe_final ANTI JOIN fed USING (numero_dpe)
    UNION ALL
    SELECT numero_dpe, etiquette_dpe, date_fin_validite_dpe, numero_dpe_remplace
    FROM {converted(CERTIFICATES)} ANTI JOIN fed USING (numero_dpe) ANTI JOIN dpe_final USING (numero_dpe)
), reached(numero_dpe, id) AS (
    SELECT numero_dpe, numero_dpe FROM dwellings
    UNION
    SELECT numero_dpe, known.id FROM reached JOIN known ON replaces = reached.id
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY numero_dpe) AS n FROM reached JOIN known USING (id)
    QUALIFY row_number() OVER (PARTITION BY numero_dpe
        ORDER BY id IN (SELECT replaces FROM known WHERE replaces <> id), expiry DESC NULLS LAST, id) = 1
)
SELECT dwelling_id, landlord_id, coalesce(n, 0) AS n_certificates, id AS current_dpe, label AS etiquette_dpe,
    expiry AS date_fin_validite_dpe,
    CASE label WHEN 'G' THEN DATE '2025-01-01' WHEN 'F' THEN DATE '2028-01-01' END AS banned_from
FROM dwellings LEFT JOIN ranked USING (numero_dpe)
"""

RENT_AFTER_WORKS = f"""
WITH renovated AS (
    SELECT dwelling_id, landlord_id, renovated_on, DATE '2026-01-01' - renovated_on - 1 AS observed_days,
        surface_habitable_logement * 18 * 12 * observed_days / 365 AS rent_expected
    FROM dwellings JOIN dpe_final USING (numero_dpe) JOIN {_FIRST_RENOVATION_DATES} USING (numero_dpe)
    WHERE etiquette_dpe IN ('F', 'G') AND surface_habitable_logement > 0 AND renovated_on < DATE '2026-01-01'
), let AS (
    SELECT days.dwelling_id, day, greatest(monthly_rent, 0) AS rent
    FROM (SELECT dwelling_id, renovated_on + unnest(range(1, observed_days + 1))::INT AS day FROM renovated) days
    JOIN leases ON days.dwelling_id = leases.dwelling_id AND day BETWEEN start_date AND coalesce(end_date, day)
    QUALIFY row_number() OVER (PARTITION BY days.dwelling_id, day ORDER BY start_date DESC, lease_id DESC) = 1
)
SELECT dwelling_id, landlord_id, renovated_on, observed_days, count(day) AS let_days, min(day) AS first_let_on,
    coalesce(sum(rent * 12 / 365), 0) AS rent_earned, rent_expected
FROM renovated LEFT JOIN let USING (dwelling_id) GROUP BY ALL
"""
