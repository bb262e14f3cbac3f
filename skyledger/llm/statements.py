"""Independent DuckDB SQL reference queries for the exact corpus plans, defined over the input tables.

The queries are brute force: they check every window and every pair that shares a shingle, so they are only
suitable for samples. They assume `doc_id` is unique. The tests compare them with the plans of the same names.
"""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_DELIMITED_WORDS = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, words[place : place + 9] AS run
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items WHERE len(words) > 0)
),
runs AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
passages AS (
    SELECT doc_id, place, ahead[1 : width] AS run
    FROM runs JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(ahead)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit FROM passages JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_DELIMITED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(run) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (run)
    WHERE one.doc_id <> other.doc_id
    GROUP BY ALL
),
links AS (
    SELECT pairs.doc_id, other_id
    FROM pairs JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT other_id, reached FROM reachable JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""
