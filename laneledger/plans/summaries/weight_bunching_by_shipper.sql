SELECT shipper_id, count(weight) AS weighed_rows,
       count(*) FILTER (weight >= 1 AND fraction > 0.2 AND fraction <= 0.3) AS just_under,
       count(*) FILTER (weight >= 1 AND fraction > 0.3 AND fraction <= 0.4) AS just_over,
       (just_under - just_over) / sqrt(just_under + just_over) AS z_score,
       just_under >= 10 AND just_under > 3 * just_over AS suspicious
FROM (SELECT *, weight - floor(weight) AS fraction FROM shipments WHERE shipper_id IS NOT NULL)
GROUP BY shipper_id
HAVING just_under + just_over > 0
