WITH names AS (
    SELECT file_name, CAST(generate_subscripts(texts, 1) - 1 AS INTEGER) AS position,
           unnest(texts) AS name
    FROM {{billing_cells}}
    WHERE is_header
)
SELECT file_name, position, name AS header, count(cells[position + 1]) AS filled_cells
FROM names
LEFT JOIN {{billing_records}} USING (file_name)
GROUP BY file_name, position, name
