"""DuckDB SQL defining the expected results of the housing stock jobs."""

from hearthplan.plans.common_sql import (
    CERTIFICATES,
    HAS_VALID_LABEL,
    IS_SCORABLE,
    converted,
    total,
)

_ADDRESS_PARTS = ("code_insee_ban", "adresse_ban", "complement_adresse")
_CERTIFICATES_WITH_ADDRESS_KEY = f"""(SELECT *, CASE WHEN {" AND ".join(f"trim({part}, ' ') <> ''" for part in _ADDRESS_PARTS)}
    THEN [{", ".join(f"lower(trim({part}, ' '))" for part in _ADDRESS_PARTS)}] ELSE [numero_dpe] END AS home
    FROM {CERTIFICATES})"""

_POOR_LABEL_COUNTS = f"""(
    SELECT code_insee, count(numero_dpe) AS n_labelled, count(*) FILTER (etiquette_dpe IN ('F', 'G')) AS n_poor
    FROM communes LEFT JOIN {CERTIFICATES} ON code_insee = code_insee_ban AND {HAS_VALID_LABEL} GROUP BY ALL)"""

_ADJACENCY_EDGES = """(
    SELECT code_insee AS a, unnest(voisins) AS b FROM communes
    UNION SELECT unnest(voisins), code_insee FROM communes
    UNION SELECT code_insee, code_insee FROM communes)"""

# Label each node with the minimum reachable node ID. ``links`` must be symmetric and include self-loops.
_CONNECTED_COMPONENTS_CTE = """
reached(node, least) USING KEY (node) AS (
    SELECT a, min(b) FROM links GROUP BY a
    UNION ALL
    SELECT a, min(reached.least) FROM reached JOIN links ON b = reached.node
    JOIN recurring.reached known ON known.node = a AND reached.least < known.least GROUP BY a
)"""

COUNT_BY_LABEL = (
    "SELECT etiquette_dpe, count(*) AS nombre_logements FROM dpe_final GROUP BY ALL"
)

COMMUNES_BY_COUNT = "SELECT nom_commune_ban, count(*) AS nombre_logements FROM dpe_final GROUP BY ALL ORDER BY 2 DESC"

COUNT_BY_COMMUNE = f"SELECT *, rank() OVER (ORDER BY nombre_logements DESC) AS count_rank FROM ({COMMUNES_BY_COUNT})"

LETTING_BAN_EXPOSURE = f"""
SELECT code_departement_ban, as_of, count(*) AS nombre_logements, count(*) FILTER (banned) AS n_banned,
    count(*) FILTER (banned AND date_fin_validite_dpe < as_of) AS n_banned_expired,
    {total("if(banned AND surface_habitable_logement > 0, surface_habitable_logement * 216, 0)")} AS rent_at_stake
FROM (
    SELECT *, etiquette_dpe = 'G' OR (etiquette_dpe = 'F' AND year(as_of) >= 2028) AS banned
    FROM dpe_final, (VALUES (DATE '2025-01-01'), (DATE '2028-01-01')) deadlines(as_of)
) GROUP BY ALL
"""

CERTIFICATE_EXPIRY_CALENDAR = """
WITH months AS (
    SELECT code_departement_ban, date_trunc('month', date_fin_validite_dpe)::DATE AS expiry_month,
        count(*) AS n_expiring, count(*) FILTER (etiquette_dpe = 'G') AS n_g
    FROM dpe_final GROUP BY ALL
)
SELECT *, sum(n_expiring) OVER (PARTITION BY code_departement_ban ORDER BY expiry_month)::BIGINT AS n_expired_so_far,
    n_expired_so_far / sum(n_expiring) OVER (PARTITION BY code_departement_ban) AS share_expired
FROM months WHERE expiry_month IS NOT NULL
UNION ALL
SELECT *, NULL, NULL FROM months WHERE expiry_month IS NULL
"""

STOCK_BY_DECADE_AND_TYPE = f"""
SELECT type_batiment, (floor(annee_construction / 10) * 10)::INT AS decade, count(*) AS nombre_logements,
    count(*) FILTER (etiquette_dpe = 'G') / count(*) AS share_g,
    median(conso_5_usages_par_m2_ep) AS median_consumption, median(cout_total_5_usages) AS median_bill,
    sum(conso_5_usages_par_m2_ep * surface_habitable_logement) FILTER {IS_SCORABLE}
        / sum(surface_habitable_logement) FILTER {IS_SCORABLE} AS weighted_consumption
FROM dpe_final GROUP BY ALL
"""

POOR_SHARE_BY_COMMUNE = f"""
WITH counts AS {_POOR_LABEL_COUNTS}
SELECT own.code_insee, own.n_labelled, own.n_poor, own.n_poor / nullif(own.n_labelled, 0) AS poor_share,
    sum(near.n_poor) / nullif(sum(near.n_labelled), 0) AS nearby_share
FROM counts own JOIN {_ADJACENCY_EDGES} ON a = own.code_insee JOIN counts near ON b = near.code_insee
GROUP BY ALL
"""

RENOVATION_ZONES = f"""
WITH RECURSIVE affected AS (
    SELECT * FROM {_POOR_LABEL_COUNTS} QUALIFY n_poor * sum(n_labelled) OVER () > n_labelled * sum(n_poor) OVER ()
), links AS (
    SELECT a, b FROM {_ADJACENCY_EDGES}
    WHERE a IN (SELECT code_insee FROM affected) AND b IN (SELECT code_insee FROM affected)
), {_CONNECTED_COMPONENTS_CTE}
SELECT code_insee, least AS zone_id, count(*) OVER (PARTITION BY least) AS zone_communes,
    sum(n_poor) OVER (PARTITION BY least)::BIGINT AS zone_poor
FROM affected JOIN reached ON node = code_insee
"""

CURRENT_CERTIFICATE_PER_HOME = f"""
SELECT numero_dpe, date_etablissement_dpe, etiquette_dpe, count(*) OVER (PARTITION BY home) AS n_certificates,
    min(date_etablissement_dpe) OVER (PARTITION BY home) AS first_issued
FROM {_CERTIFICATES_WITH_ADDRESS_KEY}
QUALIFY row_number() OVER (PARTITION BY home ORDER BY date_etablissement_dpe DESC NULLS LAST, portal_row DESC) = 1
"""

LABEL_TRANSITIONS = f"""
WITH certificates AS {converted(CERTIFICATES)}
SELECT earlier.etiquette_dpe AS label_before, later.etiquette_dpe AS label_after, count(*) AS n_pairs,
    avg(later.date_etablissement_dpe - earlier.date_etablissement_dpe) AS mean_days,
    avg(later.conso_5_usages_par_m2_ep - earlier.conso_5_usages_par_m2_ep) AS mean_change
FROM certificates later JOIN certificates earlier
    ON later.numero_dpe_remplace = earlier.numero_dpe AND later.numero_dpe <> earlier.numero_dpe
GROUP BY ALL
"""

REPLACEMENT_CHAINS = f"""
WITH RECURSIVE certificates AS {CERTIFICATES}, links AS (
    SELECT numero_dpe AS child, numero_dpe_remplace AS parent FROM certificates
    WHERE numero_dpe_remplace <> numero_dpe AND numero_dpe_remplace IN (SELECT numero_dpe FROM certificates)
), descent AS (
    SELECT numero_dpe, numero_dpe AS origin_dpe, 0 AS chain_depth FROM certificates
    WHERE numero_dpe NOT IN (SELECT child FROM links)
    UNION ALL
    SELECT child, origin_dpe, chain_depth + 1 FROM descent JOIN links ON parent = numero_dpe
)
SELECT numero_dpe, origin_dpe, chain_depth, origin_dpe IS NULL AS in_loop,
    numero_dpe IN (SELECT parent FROM links) AS superseded
FROM certificates LEFT JOIN descent USING (numero_dpe)
"""

SAME_HOME_CLUSTERS = f"""
WITH RECURSIVE certificates AS {_CERTIFICATES_WITH_ADDRESS_KEY}, replacements AS (
    SELECT numero_dpe, numero_dpe_remplace FROM certificates
    WHERE numero_dpe_remplace IN (SELECT numero_dpe FROM certificates)
), links AS (
    SELECT one.numero_dpe AS a, other.numero_dpe AS b FROM certificates one JOIN certificates other USING (home)
    UNION SELECT numero_dpe, numero_dpe_remplace FROM replacements
    UNION SELECT numero_dpe_remplace, numero_dpe FROM replacements
), {_CONNECTED_COMPONENTS_CTE}
SELECT node AS numero_dpe, least AS home_id, count(*) OVER (PARTITION BY least) AS n_certificates FROM reached
"""

WORKSITE_CLUSTERS = f"""
WITH RECURSIVE points AS (
    SELECT numero_dpe, etiquette_dpe,
        round(x_m::DECIMAL(30, 7) * 10)::HUGEINT AS x, round(y_m::DECIMAL(30, 7) * 10)::HUGEINT AS y
    FROM {CERTIFICATES}
    WHERE etiquette_dpe IN ('F', 'G') AND x_m + y_m IS NOT NULL AND NOT (x_m = 0 AND y_m = 0)
), links AS (
    SELECT p.numero_dpe AS a, q.numero_dpe AS b FROM points p JOIN points q
        ON q.x BETWEEN p.x - 1500 AND p.x + 1500
        AND (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) <= 1500 * 1500
), {_CONNECTED_COMPONENTS_CTE}
SELECT numero_dpe, least AS site_id, count(*) OVER (PARTITION BY least) AS site_size,
    count(*) FILTER (etiquette_dpe = 'G') OVER (PARTITION BY least) AS site_g
FROM points JOIN reached ON node = numero_dpe
"""
