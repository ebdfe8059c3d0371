SELECT tracking_id, row_id, billing_month, status, weight, total_fee, calculated_at,
       count(*) OVER (PARTITION BY tracking_id) AS statements
FROM shipments
WHERE tracking_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tracking_id ORDER BY calculated_at DESC NULLS LAST, row_id DESC) = 1
