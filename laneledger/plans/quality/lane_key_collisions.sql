SELECT origin, dest, origin || dest AS lane_key,
       count(*) OVER (PARTITION BY origin || dest) AS lanes_sharing, rate_rows, parcel_rows
FROM {{lane_coverage}}
QUALIFY lanes_sharing > 1
