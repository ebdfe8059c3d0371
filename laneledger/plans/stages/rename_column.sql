SELECT volume_region AS "Region Group for Vol Tier", parcel_count AS "Count TRID",
       dest_island AS "Dest Island", tier_1 AS "Tier 1", tier_2 AS "Tier 2", tier_3 AS "Tier 3",
       tier_4 AS "Tier 4", tier_5 AS "Tier 5", tier_label AS "Set"
FROM {{region_tiers}}
