"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""

# Every five hex digits of the SHA-1 digest map to four base32 digits.
ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            1 + ((('0x' || substr(hex, n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5)) & 31), 1)
        FOR n IN range(32)], '') AS payload_digest,
    if(page_id = first_page, 'response', 'revisit') AS record_type,
    nullif(first_page, page_id) AS refers_to
FROM payloads
"""
