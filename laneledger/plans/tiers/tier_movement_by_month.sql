WITH tiers AS (
    SELECT * FROM {{stream_region_tiers}} JOIN {{previous_months}} USING (billing_month)
), moves AS (
    SELECT t.billing_month, t.volume_region, t.parcel_count, t.tier,
           p.parcel_count AS previous_count, p.tier AS previous_tier,
           CASE WHEN p.tier IS NULL THEN 'new' WHEN t.tier > p.tier THEN 'up'
                WHEN t.tier < p.tier THEN 'down' ELSE 'same' END AS movement,
           row_number() OVER (PARTITION BY t.volume_region ORDER BY t.billing_month) AS month_no
    FROM tiers t
    LEFT JOIN tiers p ON p.volume_region = t.volume_region AND p.billing_month = t.previous_month
)
SELECT * EXCLUDE (month_no),
       CAST(1 + month_no - max(month_no) FILTER (movement <> 'same')
                           OVER (PARTITION BY volume_region ORDER BY month_no) AS INTEGER)
           AS months_at_tier
FROM moves
