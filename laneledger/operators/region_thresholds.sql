-- The distinct thresholds of each region and tier.
SELECT DISTINCT dest_island AS volume_region, unnest([1, 2, 3, 4, 5]) AS tier,
       unnest([tier_1, tier_2, tier_3, tier_4, tier_5]) AS threshold
FROM volume_tiers
