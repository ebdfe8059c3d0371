SELECT CAST(created_at AS DATE) AS created_on, dest, count(*) FILTER (NOT is_late) AS parcel_rows,
       coalesce(sum(weight) FILTER (NOT is_late), 0) AS total_weight,
       count(*) FILTER (is_late) AS late_rows
FROM (SELECT *, received_at > created_at + INTERVAL 720 HOUR AS is_late FROM shipments)
WHERE created_at IS NOT NULL
GROUP BY created_on, dest
