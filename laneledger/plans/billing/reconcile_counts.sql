WITH mapped AS (
    SELECT s.*
    FROM shipments s
    LEFT JOIN (SELECT DISTINCT * FROM region_map) m ON s.dest IS NOT DISTINCT FROM m.dest
), priced AS (
    SELECT * FROM {{priced_rows}}
), counts AS (
    SELECT (SELECT count(*) FROM shipments) AS input_rows,
           (SELECT count(*) FROM mapped) AS mapped_rows,
           (SELECT count(*) FROM mapped LEFT JOIN lane_rates USING (origin, dest)) AS lane_rows,
           count(*) AS output_rows,
           count(*) FILTER (bucket NOT IN ('unrouted', 'unpriced')) AS routed_rows,
           count(*) FILTER (bucket = 'unrouted') AS unrouted_rows,
           count(*) FILTER (bucket = 'unpriced') AS unpriced_rows,
           (SELECT count(*) FROM (SELECT row_id FROM priced GROUP BY row_id HAVING count(*) > 1))
               AS multiplied_parcels,
           (SELECT count(*) FROM {{region_tiers}} WHERE dest_island IS NULL)
               AS regions_without_thresholds
    FROM priced
)
SELECT *, input_rows = output_rows AND output_rows = routed_rows AS balanced FROM counts
