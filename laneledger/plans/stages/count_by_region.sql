SELECT volume_region, count(tracking_id) AS parcel_count FROM {{regional_rows}} GROUP BY ALL
