SELECT shipper_id, origin, dest, count(*) AS estimated_rows,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM shipments
WHERE shipper_id IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY shipper_id, origin, dest
QUALIFY estimated_rows * 5000 >= total_rows
