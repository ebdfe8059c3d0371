WITH counting AS (
    SELECT * FROM lane_rate_edits
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND edit_type IN ('set', 'delete')
    QUALIFY row_number() OVER (PARTITION BY origin, dest, effective_at ORDER BY edit_id DESC) = 1
),
versions AS (
    SELECT origin, dest, edit_type AS kind, edit_id, effective_at AS valid_from,
           if(edit_type = 'set', COLUMNS('^(rate_.|pricing_region|intra_flag)$'), NULL) AS "\1"
    FROM counting
    UNION ALL BY NAME
    SELECT 'initial' AS kind, * FROM lane_rates WHERE origin IS NOT NULL AND dest IS NOT NULL
),
spans AS (
    SELECT *, (
        SELECT min(effective_at) FROM counting AS later
        WHERE (later.origin, later.dest) = (versions.origin, versions.dest)
          AND (valid_from IS NULL OR effective_at > valid_from)
    ) AS valid_to
    FROM versions
)
SELECT origin, dest, kind, edit_id, valid_from, valid_to,
       rate_0, rate_1, rate_2, rate_3, rate_4, rate_5, pricing_region, intra_flag, (
    SELECT count(*) FROM shipments AS parcel
    WHERE parcel.origin = spans.origin AND parcel.dest = spans.dest
      AND (valid_from IS NULL OR created_at >= valid_from)
      AND coalesce(created_at < valid_to, true)
) AS parcel_rows
FROM spans
