WITH shipments AS {{accepted_records}}
SELECT sheet.*, coalesce(traffic, 0) AS parcel_rows
FROM {{load_lane_rate_sheet}} sheet
LEFT JOIN {{lane_traffic}} USING (origin, dest)
