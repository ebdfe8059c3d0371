WITH numbered AS (
    SELECT *, row_number() OVER in_bucket AS place, (place - 1) // 500000 + 1 AS chunk_no
    FROM {{priced_rows}}
    WINDOW in_bucket AS (PARTITION BY bucket ORDER BY surcharged DESC, row_id, rate_used)
),
files AS (
    SELECT bucket, unnest(range(1, count(place) // 500000 + 2)) AS chunk_no
    FROM {{bucket_names}} LEFT JOIN numbered USING (bucket)
    GROUP BY bucket
)
SELECT bucket || '/' || bucket || '_' || chunk_no || '.csv' AS file_name, bucket, chunk_no,
       count(place) AS row_count,
       nullif(first(tracking_id ORDER BY place), '') AS first_tracking_id,
       nullif(last(tracking_id ORDER BY place), '') AS last_tracking_id,
       coalesce(sum(billed_weight), 0) AS weight_total,
       coalesce(sum(base_charge), 0) AS base_total,
       coalesce(sum(return_charge), 0) AS return_total,
       count(base_charge) AS checked_rows
FROM files LEFT JOIN numbered USING (bucket, chunk_no)
GROUP BY bucket, chunk_no
