"""Brute-force DuckDB reference queries for the exact jobs in ``jobs``."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20"""

_LOWERCASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

URL_VERDICTS = f"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
addresses AS (
    SELECT page_id,
           coalesce({_LOWERCASE_TEMPLATE.format("regexp_extract(url, '://([^/?#]*)', 1)")}, '') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEMPLATE.format("text")}, '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])
                   FOR i IN generate_series(1, greatest(len(w) - 4, 1))]) AS shingle
    FROM words WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = min(other) AS kept
FROM reach GROUP BY doc_id"""
