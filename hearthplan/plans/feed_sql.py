"""DuckDB reference queries for the final output of the incremental and streaming jobs, run over the full tables."""

from hearthplan.plans.common_sql import (
    COLUMNS_SQL,
    METRIC_COLUMNS_SQL,
    IMPORTED,
    IN_SCOPE,
    KPI_AGGREGATES,
    HAS_VALID_LABEL,
    REPORTING_COLUMNS_SQL,
    SCORED,
    EXCEEDS_MAX_LENGTH,
    deduplicate_by_id,
    scored,
)

_DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM dpe_feed)"
_NEWEST_FIRST = "changed_at DESC, message_id DESC"
_LATEST_VALID_MESSAGES = deduplicate_by_id(
    f"(SELECT * FROM dpe_feed WHERE NOT {EXCEEDS_MAX_LENGTH})", _NEWEST_FIRST
)
_MICROSECONDS_PER_DAY = "86400000000"

STREAM_UPSERT_CERTIFICATES = f"""
SELECT {COLUMNS_SQL} FROM dpe_final ANTI JOIN {_LATEST_VALID_MESSAGES} USING (numero_dpe)
UNION ALL
SELECT {COLUMNS_SQL} FROM {_LATEST_VALID_MESSAGES} WHERE NOT withdrawn
"""

CERTIFICATE_HISTORY = """
WITH counting AS (
    SELECT * FROM dpe_feed WHERE numero_dpe IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY numero_dpe, changed_at ORDER BY message_id DESC) = 1
)
SELECT numero_dpe, make_timestamp(epoch_us(changed_at)) AS valid_from,
    lead(valid_from) OVER (PARTITION BY numero_dpe ORDER BY changed_at) AS valid_to,
    message_id, etiquette_dpe, surface_habitable_logement, conso_5_usages_par_m2_ep
FROM counting QUALIFY NOT withdrawn
"""

KEY_FIGURES_BY_MONTH = f"""
WITH months AS (
    SELECT (DATE '2024-01-01' + to_months(n::INT))::DATE AS month_start FROM range(24) numbers(n)
), states AS (
    SELECT * FROM dpe_feed WHERE numero_dpe IS NOT NULL AND NOT {EXCEEDS_MAX_LENGTH} UNION ALL BY NAME SELECT * FROM dpe_final
), standing AS (
    SELECT * FROM months, states
    WHERE changed_at IS NULL OR make_timestamp(epoch_us(changed_at))::DATE <= last_day(month_start)
    QUALIFY row_number() OVER (PARTITION BY month_start, numero_dpe ORDER BY {_NEWEST_FIRST}) = 1
)
SELECT code_departement_ban, month_start, {KPI_AGGREGATES}
FROM {scored("standing")} WHERE withdrawn IS NOT TRUE GROUP BY ALL
"""

SNAPSHOT_DELTA_REFRESH = f"""
WITH earlier AS (SELECT numero_dpe, row({REPORTING_COLUMNS_SQL}) AS was, score_priorite AS score_before FROM {SCORED}),
later AS (
    SELECT numero_dpe, row({REPORTING_COLUMNS_SQL}) AS becomes, score_priorite AS score_after
    FROM {scored(f"({STREAM_UPSERT_CERTIFICATES})")}
)
SELECT numero_dpe,
    CASE WHEN score_before IS NULL THEN 'added' WHEN score_after IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    score_before, score_after
FROM earlier FULL JOIN later USING (numero_dpe) WHERE was IS DISTINCT FROM becomes
"""

STREAM_LOAD_FIRST_SEEN = (
    f"SELECT * FROM {IMPORTED} ANTI JOIN dpe_final USING (numero_dpe)"
)

STREAM_SCORE_MESSAGES = f"""
SELECT message_id, numero_dpe, make_timestamp(epoch_us(changed_at)) AS changed_at, code_departement_ban,
    etiquette_dpe, {METRIC_COLUMNS_SQL}
FROM {scored(_DISTINCT_MESSAGES)} WHERE NOT withdrawn AND numero_dpe IS NOT NULL AND {IN_SCOPE}
"""

STREAM_DASHBOARD_KPIS = f"""
SELECT code_departement_ban, etiquette_dpe, {KPI_AGGREGATES}
FROM {scored(deduplicate_by_id("dpe_feed", _NEWEST_FIRST))} WHERE NOT withdrawn GROUP BY ALL
"""

STREAM_WEEKLY_INTAKE = f"""
SELECT date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS week_start, code_departement_ban,
    count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (NOT late AND etiquette_dpe IN ('F', 'G')) AS n_poor,
    count(*) FILTER (late) AS n_late
FROM (SELECT *, epoch_us(sent_at) - epoch_us(changed_at) > 7 * {_MICROSECONDS_PER_DAY} AS late FROM {_DISTINCT_MESSAGES} WHERE NOT withdrawn)
GROUP BY ALL
"""

STREAM_LABEL_ALERTS = f"""
WITH usable AS (SELECT * FROM {_DISTINCT_MESSAGES} WHERE NOT withdrawn AND numero_dpe IS NOT NULL AND {HAS_VALID_LABEL}),
accepted AS (
    SELECT * FROM usable own WHERE NOT EXISTS (
        FROM usable other WHERE other.numero_dpe = own.numero_dpe AND other.changed_at > own.changed_at
            AND (other.sent_at, other.message_id) < (own.sent_at, own.message_id))
), loaded AS (SELECT numero_dpe, etiquette_dpe AS first_label FROM dpe_final WHERE {HAS_VALID_LABEL})
SELECT message_id, numero_dpe, make_timestamp(epoch_us(changed_at)) AS changed_at,
    coalesce(lag(etiquette_dpe) OVER (PARTITION BY numero_dpe ORDER BY sent_at, message_id), first_label)
        AS label_before,
    etiquette_dpe AS label_after
FROM accepted LEFT JOIN loaded USING (numero_dpe)
QUALIFY label_before <> label_after AND (label_before IN ('F', 'G') OR label_after IN ('F', 'G'))
"""

STREAM_WORKS_CONFIRMATION = f"""
SELECT DISTINCT work_id, message_id, etiquette_dpe AS new_label,
    ((epoch_us(changed_at) - epoch_us(completed_at)) // {_MICROSECONDS_PER_DAY})::INT AS wait_days
FROM renovations LEFT JOIN dpe_feed ON numero_dpe_remplace = renovations.numero_dpe AND NOT withdrawn
    AND epoch_us(changed_at) - epoch_us(completed_at) BETWEEN 0 AND 180 * {_MICROSECONDS_PER_DAY}
WHERE renovations.numero_dpe IS NOT NULL AND completed_at IS NOT NULL
"""
