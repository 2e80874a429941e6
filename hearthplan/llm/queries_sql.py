"""DuckDB reference queries that define the expected counts for license scanning and substring deduplication."""

LICENSE_BASE_PHRASES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), words AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), places AS (
    SELECT row_id, place, list(word) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS ahead
    FROM words
), hits AS (
    SELECT row_id, place, CASE
        WHEN ahead = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN ahead = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN ahead[1:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
    END AS label
    FROM places
)
SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT row_id, doc_id, len(words) AS n_words FROM texts)
LEFT JOIN (FROM hits WHERE label IS NOT NULL) USING (row_id)
GROUP BY row_id, doc_id, n_words
"""

REPEATED_BYTES_SQL = """
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(doc_id, 9223372036854775807) AS rank,
        strlen(coalesce(text, '')) AS n_bytes, regexp_extract_all(hex(encode(text)), '..') AS bytes
    FROM documents
), windows AS (
    SELECT row_id, rank, start, string_agg(byte, '') OVER (
        PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS content
    FROM (SELECT row_id, rank, unnest(bytes) AS byte, unnest(range(n_bytes)) AS start FROM texts)
), repeats AS (
    SELECT row_id, start FROM windows WHERE strlen(content) = 100 QUALIFY rank > min(rank) OVER (PARTITION BY content)
), gaps AS (
    SELECT row_id, coalesce(start - lag(start) OVER (PARTITION BY row_id ORDER BY start), 51) AS gap FROM repeats
)
SELECT doc_id, n_bytes, sum(least(coalesce(gap, 0), 50))::BIGINT AS n_removed, count(*) FILTER (gap > 50) AS n_spans
FROM (SELECT row_id, doc_id, n_bytes FROM texts) LEFT JOIN gaps USING (row_id)
GROUP BY row_id, doc_id, n_bytes
"""
