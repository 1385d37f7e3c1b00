-- The overlap of every two documents that share a word triple, and all that the links reach.
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 2, least(len(words), 1)) + 1),
        lambda start: array_to_string(words[start:start + 2], ' '))) AS shingles
    FROM words
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS first, b.doc_id AS second
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, second FROM reached JOIN links ON first = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, component_size
FROM sets JOIN (
    SELECT doc_id, min(other) AS component_id, count(*) AS component_size
    FROM reached
    GROUP BY doc_id
) USING (doc_id)
