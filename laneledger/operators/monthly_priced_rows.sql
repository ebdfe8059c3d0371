-- The shipments priced month by month.
WITH parcels AS (SELECT *, billing_month AS batch FROM shipments)
SELECT * FROM {{priced_batches}}
