WITH parcels AS (SELECT *, 0 AS batch FROM {{accepted_records}}),
     region_map AS {{load_region_map_sheet}},
     volume_tiers AS {{load_volume_tier_sheet}}
SELECT * EXCLUDE (batch, tier_label) FROM {{batch_tiers}}
