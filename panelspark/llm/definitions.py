"""Reference SQL (DuckDB dialect) that defines the expected results of corpus queries in tests."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS NOT MATERIALIZED (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS NOT MATERIALIZED (
    SELECT item_id::VARCHAR AS item_id, words, least(len(words), 10) AS size
    FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0),
item_windows AS NOT MATERIALIZED (
    SELECT item_id, unnest(list_transform(
        range(len(words) - size + 1),
        lambda i: array_to_string(words[i + 1:i + size], ' '))) AS phrase
    FROM items),
doc_windows AS NOT MATERIALIZED (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS place, unnest(list_transform(
        range(len(words) - size + 1),
        lambda i: array_to_string(words[i + 1:i + size], ' '))) AS phrase
    FROM docs JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE sets AS NOT MATERIALIZED (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [text] ELSE list_distinct(list_transform(
        range(greatest(len(words) - 4, 1)),
        lambda i: array_to_string(words[i + 1:i + 5], ' '))) END AS shingles
    FROM (SELECT doc_id, text, {_WORDS_SQL} AS words FROM documents WHERE text <> '')),
members AS NOT MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, min(other) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""
