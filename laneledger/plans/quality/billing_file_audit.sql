WITH files AS (
    SELECT file_name, count(*) - 1 AS record_count, list(line_text ORDER BY line_no) AS content
    FROM billing_lines
    GROUP BY file_name
), shapes AS (
    SELECT h.file_name, CAST(len(h.texts) AS INTEGER) AS header_cells,
           CAST(35 - len(list_intersect(h.texts[:36], {{extract_headers}})) AS INTEGER)
               AS missing_headers,
           count(*) FILTER (len(cells) > len(header)) AS long_records,
           count(*) FILTER (len(cells) <= len(header) AND list_count(cells) = 0) AS blank_records,
           count(*) FILTER (len(cells) < len(header) AND list_count(cells) > 0) AS short_records
    FROM {{billing_cells}} h
    LEFT JOIN {{billing_records}} USING (file_name)
    WHERE h.is_header
    GROUP BY h.file_name, h.texts
)
SELECT file_name, shapes.file_name IS NOT NULL AS is_read, record_count,
       nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of,
       shapes.* EXCLUDE (file_name)
FROM files
LEFT JOIN shapes USING (file_name)
