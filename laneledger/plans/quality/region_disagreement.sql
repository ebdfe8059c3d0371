SELECT volume_region, pricing_region, dest_island, count(*) AS row_count,
       count(DISTINCT dest) AS destinations, coalesce(sum(base_charge), 0) AS base_total
FROM {{priced_rows}}
WHERE has_lane AND (volume_region = pricing_region AND pricing_region = dest_island) IS NOT TRUE
GROUP BY volume_region, pricing_region, dest_island
