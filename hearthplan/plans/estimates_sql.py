"""DuckDB reference queries for the estimation jobs that have an exact expected result."""

LEASE_END_PROBABILITY = """
WITH spells AS (
    SELECT DISTINCT lease_id, dwelling_id, coalesce(end_date < DATE '2026-01-01', false) AS ended,
        (if(ended, end_date, DATE '2026-01-01') - start_date)::INT AS days
    FROM leases WHERE start_date <= DATE '2026-01-01' AND coalesce(end_date >= start_date, true)
), tallies AS (
    SELECT ended, days, count(*) AS n FROM spells GROUP BY ALL
), hazards AS (
    SELECT ending.days AS t, ending.n / sum(exposed.n) AS hazard
    FROM tallies ending JOIN tallies exposed ON exposed.days + exposed.ended::INT > ending.days
    WHERE ending.ended GROUP BY ending.days, ending.n
), chances AS (
    SELECT days, 1 - coalesce(product(1 - hazard), 1) AS end_probability
    FROM tallies LEFT JOIN hazards ON t BETWEEN days AND days + 364 WHERE NOT ended GROUP BY days
)
SELECT lease_id, dwelling_id, days AS age_days, end_probability FROM spells JOIN chances USING (days) WHERE NOT ended
"""
