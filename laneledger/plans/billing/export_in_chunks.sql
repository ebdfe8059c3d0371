SELECT bucket, chunk_no, file_name,
       'chunked_export/bucket=' || bucket || '/chunk_no=' || chunk_no AS folder,
       count(*) AS row_count, count(*) FILTER (surcharged) AS surcharged_rows,
       min(row_position) AS first_position
FROM {{assign_chunks}}
GROUP BY bucket, chunk_no, file_name
