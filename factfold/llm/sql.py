"""DuckDB reference queries for testing the corpus queries that can be expressed in SQL."""

URL_VERDICTS = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), addresses AS (
    SELECT row_number() OVER () AS n, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC) = 1
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id) = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""
