WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY billing_month, volume_region
        ORDER BY created_at NULLS LAST, row_id) AS threshold
    FROM {{regional_rows}}
    WHERE tracking_id IS NOT NULL
)
SELECT billing_month, volume_region, tier, threshold, row_id, created_at
FROM numbered
JOIN {{region_thresholds}} USING (volume_region, threshold)
