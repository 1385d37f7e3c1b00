-- Each document against every window of every item, by comparing the windows as strings.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id, width, unnest(list_transform(range(1, len(words) - width + 2),
        lambda start: array_to_string(words[start:start + width - 1], ' '))) AS spelled
    FROM (SELECT *, least(len(words), 13) AS width FROM words WHERE is_item AND len(words) > 0)
), document_windows AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda place: array_to_string(words[place:place + width - 1], ' '))) AS spelled
    FROM words, (SELECT DISTINCT width FROM item_windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(start, start + width)) AS word
        FROM document_windows d JOIN item_windows i USING (spelled))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM words LEFT JOIN hits USING (id)
WHERE NOT is_item
