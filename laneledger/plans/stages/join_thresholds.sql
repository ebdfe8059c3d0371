SELECT * EXCLUDE (tier, tier_label) FROM {{region_tiers}}
