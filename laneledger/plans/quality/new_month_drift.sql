WITH all_rows AS (
    SELECT true AS is_new, unnest([file_name, NULL]) AS file_name, status, origin, dest, weight
    FROM {{accepted_records}}
    UNION ALL
    SELECT false, NULL, status, origin, dest, weight FROM shipments
),
shares AS (
    SELECT is_new, file_name, feature, value, count(*) AS n,
           n / sum(n) OVER (PARTITION BY is_new, file_name, feature) AS share
    FROM (
        SELECT is_new, file_name, unnest(['status', 'origin', 'dest', 'weight_band']) AS feature,
               unnest([
                   status, origin, dest,
                   if(weight IS NULL, NULL, greatest(1, ceil(weight - 0.3)))::VARCHAR
               ]) AS value
        FROM all_rows
    )
    GROUP BY is_new, file_name, feature, value
),
both_sides AS (
    SELECT file_name, feature, value, n, share FROM shares WHERE is_new
    UNION ALL
    SELECT groups.file_name, feature, value, 0, -share
    FROM (SELECT DISTINCT file_name, feature FROM shares WHERE is_new) AS groups
    JOIN shares USING (feature)
    WHERE NOT is_new
),
gaps AS (
    SELECT file_name, feature, value, sum(n) AS n, min(share) > 0 AS unseen, abs(sum(share)) AS gap
    FROM both_sides
    GROUP BY ALL
)
SELECT file_name, feature, sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_rows,
       sum(if(unseen, n, 0))::BIGINT AS unseen_rows,
       if(EXISTS (FROM shipments), sum(gap) / 2, NULL) AS distance
FROM gaps
GROUP BY file_name, feature
