SELECT row_id, tracking_id, status, origin, dest, weight, volume_region, pricing_region, intra_flag,
       dest_island, tier, rate_used, billed_weight, base_charge, return_charge, reject_reason
FROM {{priced_rows}}
