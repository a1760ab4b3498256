"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (
         SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
                sha256(coalesce(html, '')) AS payload_digest
         FROM pages),
     repeats AS (
         SELECT *, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) AS earlier
         FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND earlier IS NOT NULL, 'revisit', 'response') AS record_type,
       if(payload_bytes >= 100, earlier, NULL) AS refers_to
FROM repeats
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
         SELECT vec_id,
                list_transform(embedding, lambda x: CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT))
                    AS steps
         FROM embeddings
         WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
     scores AS (
         SELECT q.vec_id AS query_id, c.vec_id,
                list_sum(list_transform(list_zip(q.steps, c.steps), lambda p: p[1] * p[2])) AS total
         FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
         WHERE q.vec_id % 100 = 0)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY coalesce(total, 0) DESC, vec_id)
            AS INTEGER) AS rank,
       vec_id, CAST(coalesce(total, 0) AS BIGINT) AS score
FROM scores
QUALIFY rank <= 10
"""
