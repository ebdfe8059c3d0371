-- The control totals of a run on the billing files and the workbook.
WITH shipments AS {{accepted_records}},
     region_map AS {{load_region_map_sheet}},
     volume_tiers AS {{load_volume_tier_sheet}},
     lane_rates AS {{load_lane_rate_sheet}},
     priced AS {{priced_rows}}
SELECT * FROM {{bucket_totals}}
