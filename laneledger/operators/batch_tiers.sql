-- The tier report of each batch in the relation parcels.
WITH volumes AS (
    SELECT p.batch, m.volume_region, count(p.tracking_id) AS parcel_count
    FROM parcels p
    JOIN (SELECT DISTINCT * FROM region_map) m ON p.dest IS NOT DISTINCT FROM m.dest
    WHERE m.volume_region IS NOT NULL
    GROUP BY ALL
)
SELECT v.*, dest_island, tier_1, tier_2, tier_3, tier_4, tier_5,
       {{tier_rule}} AS tier,
       CASE WHEN tier = 0 THEN 'Existing Rate' ELSE 'Tier ' || tier || ' Rate' END AS tier_label
FROM volumes v
LEFT JOIN volume_tiers t ON t.dest_island = v.volume_region
