-- The tier that parcel_count earns against tier_1 to tier_5.
CASE
    WHEN parcel_count < tier_1 THEN 0
    WHEN parcel_count >= tier_1 AND parcel_count < tier_2 THEN 1
    WHEN parcel_count >= tier_2 AND parcel_count < tier_3 THEN 2
    WHEN parcel_count >= tier_3 AND parcel_count < tier_4 THEN 3
    WHEN parcel_count >= tier_4 AND parcel_count < tier_5 THEN 4
    ELSE 5
END
