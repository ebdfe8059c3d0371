WITH once AS (
    SELECT * FROM shipments
    WHERE tracking_id IS NULL OR row_id IN (SELECT row_id FROM {{upsert_recalculated_parcels}})
), priced_once AS (
    WITH shipments AS (SELECT * FROM once)
    SELECT * FROM {{monthly_priced_rows}}
), runs AS (
    SELECT false AS is_after, * FROM {{monthly_priced_rows}}
    UNION ALL
    SELECT true, * FROM priced_once
)
SELECT billing_month, pricing_region,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       coalesce(sum(amount) FILTER (NOT is_after), 0) AS amount_before,
       coalesce(sum(amount) FILTER (is_after), 0) AS amount_after,
       amount_after - amount_before AS change
FROM runs
WHERE base_charge IS NOT NULL
GROUP BY billing_month, pricing_region
