WITH judged AS (
    SELECT dest,
           CASE WHEN NOT EXISTS (FROM region_map m WHERE m.dest IS NOT DISTINCT FROM s.dest)
                THEN 'unmapped'
                WHEN NOT EXISTS (FROM region_map m WHERE m.dest IS NOT DISTINCT FROM s.dest
                                                     AND m.volume_region IS NOT NULL)
                THEN 'no_region'
                WHEN tracking_id IS NULL THEN 'no_tracking_id' END AS cause,
           EXISTS (FROM lane_rates l WHERE l.origin = s.origin AND l.dest = s.dest) AS has_lane
    FROM shipments s
)
SELECT dest, cause, count(*) AS parcel_rows, count(*) FILTER (has_lane) AS rows_with_lane
FROM judged
WHERE cause IS NOT NULL
GROUP BY dest, cause
