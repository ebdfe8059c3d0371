SELECT * FROM {{region_tiers}} ORDER BY volume_region, tier
