-- Each document's words that lie in a ten-word window of a benchmark item, or in a shorter item.
WITH texts AS (
    SELECT 'document' AS role, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT role, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), grams AS (
    SELECT id AS item_id, least(len(words), 10) AS size, unnest([
        array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS gram
    FROM worded
    WHERE role = 'item' AND len(words) > 0
), windows AS (
    SELECT id, unnest([
        {'start': i, 'gram': array_to_string(words[i:i + size - 1], ' ')}
        FOR i IN range(1, len(words) - size + 2)], recursive := true)
    FROM worded, (SELECT DISTINCT size FROM grams)
    WHERE role = 'document'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit,
        list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + size)) AS word
        FROM windows JOIN grams USING (gram))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE role = 'document'
