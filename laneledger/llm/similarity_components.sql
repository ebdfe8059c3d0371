WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start : start + 4], ' ')
        FOR start IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
overlapping AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS common
    FROM shingles AS one
    JOIN shingles AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
),
links AS (
    SELECT overlapping.doc_id, partner
    FROM overlapping
    JOIN sizes AS one ON one.doc_id = overlapping.doc_id
    JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * common >= 75 * (one.size + other.size - common)
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT
    doc_id,
    coalesce(size, 0) AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
FROM documents
LEFT JOIN sizes USING (doc_id)
