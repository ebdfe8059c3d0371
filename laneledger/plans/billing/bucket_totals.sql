-- The control totals of the relation priced. How rows are spread over files is left open.
SELECT bucket, count(p.bucket) AS row_count, count(*) FILTER (surcharged) AS surcharged_rows,
       coalesce(sum(base_charge), 0) AS base_total, coalesce(sum(return_charge), 0) AS return_total
FROM {{bucket_names}}
LEFT JOIN priced p USING (bucket)
GROUP BY bucket
