"""DuckDB SQL reference implementations of the exact queries, used to verify their results in tests."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item, text FROM benchmark)
),
places AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts),
windows AS (
    SELECT DISTINCT item, least(10, len(words)) AS size, array_to_string(words[place:place + 9], ' ') AS phrase
    FROM places WHERE doc_id IS NULL AND place <= greatest(1, len(words) - 9)
),
phrases AS (
    SELECT doc_id, place, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM places JOIN (SELECT DISTINCT size FROM windows) ON place + size - 1 <= len(words)
),
hits AS (SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM phrases JOIN windows USING (phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT hits.item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item, ',' ORDER BY hits.item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([array_to_string(words[place:place + 4], ' ')
                                  FOR place IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)]) AS shingles
    FROM texts
),
members AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""
