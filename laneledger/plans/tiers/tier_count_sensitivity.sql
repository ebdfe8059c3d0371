WITH counts AS (
    SELECT volume_region,
           unnest(['as_billed', 'distinct_ids', 'without_returns', 'completed_only'])
               AS counting_rule,
           unnest([count(tracking_id),
                   count(DISTINCT tracking_id),
                   count(tracking_id) FILTER (status IS DISTINCT FROM 'Returned to Sender'),
                   count(tracking_id) FILTER (status = 'Completed')]) AS parcel_count
    FROM {{regional_rows}}
    GROUP BY volume_region
), tiers AS (
    SELECT volume_region, counting_rule, parcel_count, max({{tier_rule}}) AS tier
    FROM counts
    LEFT JOIN volume_tiers ON dest_island = volume_region
    GROUP BY volume_region, counting_rule, parcel_count
)
SELECT t.*, t.tier - billed.tier AS tier_change
FROM tiers t
JOIN tiers billed ON billed.volume_region = t.volume_region AND billed.counting_rule = 'as_billed'
