WITH tiers AS (
    SELECT *, [tier_1, tier_2, tier_3, tier_4, tier_5] AS thresholds FROM {{region_tiers}}
)
SELECT volume_region, parcel_count, tier,
       list_min([k FOR k IN [1, 2, 3, 4, 5] IF k > tier AND thresholds[k] > parcel_count])
           AS next_tier,
       thresholds[next_tier] - parcel_count AS parcels_short,
       parcel_count - thresholds[tier] AS cushion
FROM tiers
