WITH counts AS (
    SELECT volume_region, CAST(created_at AS DATE) AS created_on, count(*) AS n
    FROM {{regional_rows}}
    WHERE tracking_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT volume_region,
           CAST(unnest(generate_series(min(created_on), max(created_on), INTERVAL 1 DAY)) AS DATE)
               AS created_on
    FROM counts
    GROUP BY volume_region
), filled AS (
    SELECT days.*, coalesce(n, 0) AS parcel_count
    FROM days LEFT JOIN counts USING (volume_region, created_on)
)
SELECT *,
       CAST(sum(parcel_count) OVER (PARTITION BY volume_region, date_trunc('month', created_on)
                                    ORDER BY created_on) AS BIGINT) AS month_to_date,
       sum(parcel_count) OVER (PARTITION BY volume_region ORDER BY created_on ROWS 6 PRECEDING) / 7
           AS mean_7_days
FROM filled
