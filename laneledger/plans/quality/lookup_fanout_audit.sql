WITH multiplied AS (
    SELECT row_id, origin, dest, count(*) AS output_rows,
           sum(amount) AS amount_total, sum(amount) - max(amount) AS excess
    FROM {{priced_rows}}
    GROUP BY row_id, origin, dest
    HAVING count(*) > 1
), repeated_regions AS (
    SELECT volume_region AS pricing_region FROM {{region_tiers}} GROUP BY ALL HAVING count(*) > 1
)
SELECT row_id, output_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM region_map) m
        WHERE m.dest IS NOT DISTINCT FROM p.dest) AS region_matches,
       (SELECT count(*) FROM lane_rates l WHERE l.origin = p.origin AND l.dest = p.dest)
           AS lane_matches,
       EXISTS (FROM lane_rates l JOIN repeated_regions USING (pricing_region)
               WHERE l.origin = p.origin AND l.dest = p.dest) AS repeated_thresholds,
       amount_total, excess
FROM multiplied p
