SELECT row_id, origin, dest, rates[1] AS rate_0, rates[2] AS rate_1, rates[3] AS rate_2,
       rates[4] AS rate_3, rates[5] AS rate_4, rates[6] AS rate_5, pricing_region, intra_flag
FROM shipments
LEFT JOIN {{parsed_lanes}} USING (origin, dest)
