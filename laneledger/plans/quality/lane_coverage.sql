WITH rated AS (
    SELECT origin, dest, count(*) AS n FROM lane_rates GROUP BY ALL
), used AS (
    SELECT origin, dest, count(*) AS n, count(DISTINCT billing_month) AS months,
           max(created_at) AS last_created_at
    FROM shipments
    GROUP BY ALL
)
SELECT origin, dest,
       CASE WHEN rated.n IS NULL THEN 'unrated' WHEN used.n IS NULL THEN 'unused' ELSE 'covered' END
           AS coverage,
       coalesce(rated.n, 0) AS rate_rows, coalesce(used.n, 0) AS parcel_rows,
       coalesce(months, 0) AS months_used, last_created_at
FROM rated
FULL JOIN used USING (origin, dest)
WHERE origin IS NOT NULL AND dest IS NOT NULL
