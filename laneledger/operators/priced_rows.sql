-- All shipments priced as one batch.
WITH parcels AS (SELECT *, 0 AS batch FROM shipments)
SELECT * FROM {{priced_batches}}
