-- The priced rows of the relation matched, which is parcels with their lane rows.
WITH limits AS (
    SELECT batch, floor(max(weight)) AS whole_units FROM parcels GROUP BY batch
), rated AS (
    SELECT p.*, m.volume_region, t.volume_region AS tier_region,
           t.* EXCLUDE (batch, volume_region), p.rates[t.tier + 1] AS rate_text,
           CAST(CASE WHEN whole_units >= 1 AND weight <= whole_units + 0.3 THEN {{weight_band}}
                     ELSE weight END AS DECIMAL(18, 6)) AS billed_weight
    FROM matched p
    JOIN limits ON limits.batch = p.batch
    LEFT JOIN (SELECT DISTINCT * FROM region_map) m ON p.dest IS NOT DISTINCT FROM m.dest
    LEFT JOIN {{batch_tiers}} t ON t.batch = p.batch AND t.volume_region = p.pricing_region
)
SELECT *,
       {{rate_value}} AS rate_used,
       coalesce(status = 'Returned to Sender' AND intra_flag = 'No', false) AS surcharged,
       CAST(CAST(billed_weight AS DECIMAL(19, 6)) * rate_used AS DECIMAL(31, 6)) AS base_charge,
       CAST(CASE WHEN surcharged THEN base_charge * 1.25 END AS DECIMAL(35, 8)) AS return_charge,
       coalesce(return_charge, base_charge) AS amount,
       CASE WHEN NOT has_lane THEN 'no_lane'
            WHEN tier IS NULL THEN 'no_tier'
            WHEN rate_used IS NULL THEN 'bad_rate' END AS reject_reason,
       CASE WHEN reject_reason IS NOT NULL THEN 'unpriced'
            WHEN dest_island IS NULL THEN 'blank'
            WHEN dest_island IN (
                'Greater Jakarta', 'West Java', 'Central Java', 'East Java', 'Bali', 'Sumatera',
                'Kalimantan', 'Sulawesi', 'Maluku', 'Nusa', 'Papua')
            THEN replace(dest_island, ' ', '_')
            ELSE 'unrouted' END AS bucket
FROM rated
