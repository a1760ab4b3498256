"""DuckDB reference queries for ``identity``, using all-pairs comparison and transitive closure."""

from __future__ import annotations

from pledgeline.plans.common_sql import NORMALIZED_RECRUITER, trim_spaces_sql

DUPLICATE_LEAD_CLUSTERS = f"""
WITH RECURSIVE
ids AS (SELECT lead_pk, nullif(ltrim({trim_spaces_sql("result_id")}, '0'), '') AS plain FROM leads),
links AS (
    SELECT a.lead_pk AS one, b.lead_pk AS other FROM ids a JOIN ids b USING (plain)
    UNION
    SELECT l.lead_pk, c.lead_pk FROM leads l JOIN calls c ON c.call_pk = l.last_call_pk
    WHERE c.lead_pk IN (SELECT lead_pk FROM leads)
),
edges AS MATERIALIZED (SELECT one, other FROM links UNION SELECT other, one FROM links),
reachable(origin, lead_pk) AS (
    SELECT lead_pk, lead_pk FROM leads
    UNION
    SELECT origin, other FROM reachable JOIN edges ON one = lead_pk WHERE other > origin
)
SELECT lead_pk, min(origin) AS cluster_pk, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reachable
GROUP BY lead_pk
"""

# DuckDB's levenshtein counts bytes, so it only prefilters candidate pairs. The exact check uses
# substrings, which count code points.
RECRUITER_SPELLING_MATCHES = f"""
WITH spellings AS (
    SELECT {NORMALIZED_RECRUITER} AS s, count(*) AS leads FROM leads WHERE s IS NOT NULL GROUP BY 1
),
near AS MATERIALIZED (
    SELECT a.s AS spelling, a.leads AS lead_count, b.s AS suggested, b.leads AS suggested_leads
    FROM spellings a JOIN spellings b ON levenshtein(a.s, b.s) <= 4
)
SELECT * FROM near
WHERE list_bool_or(list_transform(range(length(spelling) + 1), lambda n:
    left(spelling, n) = left(suggested, n) AND (
        substr(spelling, n + 2) = substr(suggested, n + 2)
        OR substr(spelling, n + 1) = substr(suggested, n + 2)
        OR substr(spelling, n + 2) = substr(suggested, n + 1))))
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY suggested_leads DESC, suggested) = 1
"""
