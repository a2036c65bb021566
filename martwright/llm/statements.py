"""Straightforward reference implementations of three of the queries in DuckDB SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER ranked = 1 AS kept,
       text_sha256
FROM squeezed
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id NULLS LAST)
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT line, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, phrase IS NOT NULL AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY phrase) AS repeated
    FROM windows
),
covered AS (
    SELECT line, place, word, bool_or(repeated) OVER behind AS removed
    FROM judged
    WINDOW behind AS (PARTITION BY line ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
),
kept AS (
    SELECT line, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM covered
    WHERE NOT removed
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (line)
"""

URL_VERDICTS_SQL = r"""
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
addresses AS (
    SELECT row_number() OVER () AS line, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(rule) DESC, rules.verdict DESC) = 1
"""
