"""DuckDB reference queries for the corpus jobs whose output can be expressed in SQL."""

import string

NEAR_DUPLICATE_GROUPS = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    places AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS following
        FROM split),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle
        FROM places WHERE following IS NOT NULL OR n_words = 1),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * n >= 80 * (x.size + y.size - n)),
    reached (doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
        doc_id = min(other) AS kept
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size"""
