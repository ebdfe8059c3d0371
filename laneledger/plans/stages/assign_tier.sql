SELECT volume_region, parcel_count, tier, tier_label FROM {{region_tiers}}
