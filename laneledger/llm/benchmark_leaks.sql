WITH items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words,
           least(len(words), 5) AS width
    FROM benchmark
    WHERE width > 0
),
item_shingles AS (
    SELECT DISTINCT item_id, unnest([
        words[start : start + width - 1] FOR start IN range(1, len(words) - width + 2)
    ]) AS shingle
    FROM items
),
worded AS (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM documents),
document_shingles AS (
    SELECT DISTINCT doc_id, unnest([
        words[start : start + width - 1] FOR start IN range(1, len(words) - width + 2)
    ]) AS shingle
    FROM worded, (SELECT DISTINCT width FROM items)
),
leaks AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM document_shingles
    JOIN item_shingles USING (shingle)
    JOIN (SELECT item_id, count(*) AS size FROM item_shingles GROUP BY item_id) USING (item_id)
    GROUP BY doc_id, item_id, size
    HAVING 100 * count(*) >= 75 * size
)
SELECT
    doc_id,
    count(containment) > 0 AS contaminated,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
    coalesce(max(containment), 0) AS containment
FROM documents
LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
