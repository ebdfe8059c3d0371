SELECT * FROM {{region_tiers}}
