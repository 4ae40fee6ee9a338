"""DuckDB equivalents of the queries in :mod:`carepanel.llm.queries` that can be expressed in SQL."""

ARCHIVE_ROUND_TRIP_SQL = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), compared AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER alike, page_id) END AS refers_to
    FROM measured
    WINDOW alike AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM compared
"""
