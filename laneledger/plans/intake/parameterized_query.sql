SELECT dest, count(*) AS parcel_rows, sum(weight) AS total_weight
FROM shipments
WHERE created_at >= TIMESTAMP '2025-02-01' AND created_at < TIMESTAMP '2025-04-01'
  AND status = 'Returned to Sender' AND weight >= 0.5
GROUP BY dest
