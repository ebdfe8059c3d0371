-- The priced rows of each batch in the relation parcels.
WITH matched AS (
    SELECT p.*, l.origin IS NOT NULL AS has_lane, l.pricing_region, l.intra_flag,
           [l.rate_0, l.rate_1, l.rate_2, l.rate_3, l.rate_4, l.rate_5] AS rates
    FROM parcels p
    LEFT JOIN lane_rates l ON l.origin = p.origin AND l.dest = p.dest
)
SELECT * FROM {{priced_matches}}
