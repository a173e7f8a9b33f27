"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

import string

_LOWER = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

URL_VERDICTS_SQL = f"""
WITH rules(domain, prefix, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
addresses AS (
    SELECT page_id, split_part(split_part(
        CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END, '?', 1), '#', 1) AS address
    FROM pages
),
parsed AS (
    SELECT page_id, translate(split_part(address, '/', 1), {_LOWER}) AS host, address[length(host) + 1:] AS path
    FROM addresses
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

EXACT_DEDUP_SQL = f"""
WITH folded AS (SELECT doc_id, translate(coalesce(text, ''), {_LOWER}) AS text FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded WINDOW copies AS (PARTITION BY text)
"""
