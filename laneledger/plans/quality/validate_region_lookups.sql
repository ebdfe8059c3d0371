WITH pairs AS (
    SELECT DISTINCT * FROM region_map
), destinations (issue, subject) AS (
    SELECT 'several_regions', dest FROM pairs GROUP BY dest HAVING count(*) > 1
    UNION
    SELECT 'no_region', dest FROM pairs WHERE volume_region IS NULL
), regions (issue, subject) AS (
    SELECT 'no_thresholds', volume_region
    FROM pairs ANTI JOIN volume_tiers ON volume_region = dest_island
    UNION
    SELECT 'unused_thresholds', dest_island
    FROM volume_tiers ANTI JOIN pairs ON volume_region = dest_island
    UNION
    SELECT 'repeated_thresholds', dest_island
    FROM volume_tiers GROUP BY dest_island HAVING count(*) > 1
    UNION
    SELECT 'missing_threshold', dest_island
    FROM volume_tiers WHERE list_count([tier_1, tier_2, tier_3, tier_4, tier_5]) < 5
    UNION
    SELECT 'unordered_thresholds', dest_island
    FROM volume_tiers
    WHERE tier_1 >= tier_2 OR tier_2 >= tier_3 OR tier_3 >= tier_4 OR tier_4 >= tier_5
)
SELECT *, (SELECT count(*) FROM shipments WHERE dest IS NOT DISTINCT FROM subject) AS parcel_rows
FROM destinations
UNION ALL
SELECT *, (SELECT count(*) FROM {{regional_rows}} WHERE volume_region = subject)
FROM regions
WHERE subject IS NOT NULL
