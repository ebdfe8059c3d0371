WITH lanes AS (
    SELECT *, count(*) OVER (PARTITION BY origin, dest) AS lane_rows,
           pricing_region IN (SELECT volume_region FROM region_map) AS region_is_known
    FROM {{parsed_lanes}}
), issues AS (
    SELECT origin, dest, unnest([
        if(origin <> '' AND dest <> '', NULL, 'missing_key'),
        if(lane_rows > 1, 'repeated_lane', NULL),
        if(list_count(rates) < 6, 'bad_rate', NULL),
        if(list_min(rates) <= 0, 'nonpositive_rate', NULL),
        if(list_bool_or([rates[k + 1] > rates[k] FOR k IN range(1, 6)]), 'rising_rate', NULL),
        if(intra_flag IN ('Yes', 'No'), NULL, 'odd_flag'),
        if(region_is_known, NULL, 'unknown_region')
    ]) AS issue
    FROM lanes
)
SELECT origin, dest, issue, count(*) AS rate_rows, coalesce(max(traffic), 0) AS parcel_rows
FROM issues
LEFT JOIN {{lane_traffic}} USING (origin, dest)
WHERE issue IS NOT NULL
GROUP BY origin, dest, issue
