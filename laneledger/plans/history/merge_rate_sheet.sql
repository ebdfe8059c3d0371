WITH both_editions AS (
    SELECT false AS is_new, * FROM lane_rates
    UNION ALL BY NAME
    SELECT true AS is_new, * FROM {{load_lane_rate_sheet}}
), lane_rows AS (
    SELECT DISTINCT is_new, origin, dest,
           list_transform(
               [rate_0, rate_1, rate_2, rate_3, rate_4, rate_5, pricing_region, intra_flag],
               lambda cell: coalesce(cell, '')) AS terms
    FROM both_editions
    WHERE origin <> '' AND dest <> ''
), lanes AS (
    SELECT origin, dest,
           list(terms ORDER BY terms) FILTER (NOT is_new) AS old_terms,
           list(terms ORDER BY terms) FILTER (is_new) AS new_terms
    FROM lane_rows
    GROUP BY origin, dest
)
SELECT origin, dest,
       CASE WHEN old_terms IS NULL THEN 'inserted'
            WHEN new_terms IS NULL THEN 'deleted'
            WHEN old_terms = new_terms THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       coalesce(len(old_terms), 0) AS old_rows, coalesce(len(new_terms), 0) AS new_rows,
       coalesce(traffic, 0) AS parcel_rows
FROM lanes
LEFT JOIN {{lane_traffic}} USING (origin, dest)
