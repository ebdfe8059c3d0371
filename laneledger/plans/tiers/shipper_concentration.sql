WITH shippers AS (
    SELECT volume_region, shipper_id, count(*) AS own,
           sum(count(*)) OVER (PARTITION BY volume_region) AS whole
    FROM {{regional_rows}}
    WHERE tracking_id IS NOT NULL
    GROUP BY volume_region, shipper_id
), tiers AS (
    SELECT volume_region, parcel_count, max({{tier_rule}}) AS tier
    FROM (SELECT volume_region, unnest([whole, whole - own]) AS parcel_count FROM shippers)
    LEFT JOIN volume_tiers ON dest_island = volume_region
    GROUP BY volume_region, parcel_count
)
SELECT s.volume_region, shipper_id, own AS parcel_count, row_number() OVER ranking AS shipper_rank,
       sum(own) OVER ranking / whole AS cumulative_share, actual.tier, reduced.tier AS tier_without
FROM shippers s
JOIN tiers actual ON actual.volume_region = s.volume_region AND actual.parcel_count = whole
JOIN tiers reduced ON reduced.volume_region = s.volume_region AND reduced.parcel_count = whole - own
WHERE shipper_id IS NOT NULL
WINDOW ranking AS (PARTITION BY s.volume_region ORDER BY own DESC, shipper_id)
