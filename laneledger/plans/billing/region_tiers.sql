WITH parcels AS (SELECT *, 0 AS batch FROM shipments)
SELECT * EXCLUDE (batch) FROM {{batch_tiers}}
