WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY bucket ORDER BY surcharged DESC, row_id) AS row_position
    FROM {{priced_rows}}
)
SELECT bucket, row_position, row_id, surcharged, (row_position - 1) // 500000 + 1 AS chunk_no,
       bucket || '/' || bucket || '_' || chunk_no || '.csv' AS file_name
FROM numbered
