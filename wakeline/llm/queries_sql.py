"""DuckDB SQL reference implementations for a subset of `queries`, using exhaustive n-gram comparison."""

SUBSTRING_DEDUP = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

URL_VERDICTS = r"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, n, unnest(range(1, len(words) - n + 2)) AS place,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM texts JOIN lengths ON doc_id IS NOT NULL OR n = least(len(words), 10)
), hits AS (
    SELECT doc.doc_id, item.item_id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.n)) AS place
    FROM windows doc JOIN windows item USING (passage)
    WHERE doc.doc_id IS NOT NULL AND item.item_id IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""
