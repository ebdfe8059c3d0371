SELECT row_id, volume_region AS volume_region_x, tier_region AS volume_region_y FROM {{priced_rows}}
