WITH deciding AS (
    SELECT * FROM lane_rate_edits
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND edit_type IN ('set', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY origin, dest ORDER BY effective_at DESC, edit_id DESC) = 1
)
SELECT * FROM lane_rates ANTI JOIN deciding USING (origin, dest)
UNION ALL BY NAME
SELECT * EXCLUDE (effective_at, edit_type) FROM deciding WHERE edit_type = 'set'
