"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

_REACHABILITY_CTE = """
reach(node, other) AS (
    SELECT node, other FROM links
    UNION
    SELECT reach.node, links.other FROM reach JOIN links ON links.node = reach.other
),
classes AS (SELECT node, min(other) AS smallest FROM reach GROUP BY node)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) END >= 0.93
),
{_REACHABILITY_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
       least(vec_id, smallest) AS component_id, vec_id = least(vec_id, smallest) AS kept
FROM embeddings LEFT JOIN classes ON node = vec_id
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_ASCII_LOWER}), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i : i + 3], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS node, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT node, other FROM shared JOIN sizes a ON a.doc_id = node JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 80 * (a.size + b.size - shared.size)
),
{_REACHABILITY_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       least(doc_id, smallest) AS component_id, doc_id = least(doc_id, smallest) AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN classes ON node = doc_id
"""

REPEATED_LINES = rf"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_LOWER}
    ) AS line_key
    FROM lines
),
frequent AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped
    FROM keyed LEFT JOIN frequent USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
