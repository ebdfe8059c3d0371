SELECT row_id, pricing_region, parcel_count, dest_island, tier FROM {{priced_rows}}
