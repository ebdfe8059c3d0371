WITH parcels AS (
    SELECT s.*, 0 AS batch,
           (SELECT edit_id FROM lane_rate_edits e
            WHERE e.origin = s.origin AND e.dest = s.dest AND e.edit_type IN ('set', 'delete')
              AND e.effective_at <= s.created_at
            ORDER BY effective_at DESC, edit_id DESC
            LIMIT 1) AS edit_id
    FROM shipments s
), editions AS (
    SELECT * FROM lane_rates
    UNION ALL BY NAME
    SELECT DISTINCT * FROM lane_rate_edits WHERE edit_type = 'set'
), matched AS (
    SELECT p.*, l.origin IS NOT NULL AS has_lane, l.pricing_region, l.intra_flag,
           [l.rate_0, l.rate_1, l.rate_2, l.rate_3, l.rate_4, l.rate_5] AS rates
    FROM parcels p
    LEFT JOIN editions l
        ON l.origin = p.origin AND l.dest = p.dest AND l.edit_id IS NOT DISTINCT FROM p.edit_id
)
SELECT row_id, edit_id, pricing_region, tier, rate_used, billed_weight, base_charge, return_charge,
       reject_reason
FROM {{priced_matches}}
