WITH parcels AS (SELECT *, billing_month AS batch FROM shipments)
SELECT batch AS billing_month, volume_region, parcel_count, max(tier) AS tier
FROM {{batch_tiers}}
GROUP BY batch, volume_region, parcel_count
