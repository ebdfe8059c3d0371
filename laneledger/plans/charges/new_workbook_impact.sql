WITH old_run AS (
    SELECT row_id, dest, coalesce(sum(amount), 0) AS amount, count(reject_reason) > 0 AS rejected
    FROM {{monthly_priced_rows}}
    GROUP BY row_id, dest
), new_run AS (
    WITH region_map AS {{load_region_map_sheet}},
         volume_tiers AS {{load_volume_tier_sheet}},
         lane_rates AS {{load_lane_rate_sheet}}
    SELECT row_id, coalesce(sum(amount), 0) AS amount, count(reject_reason) > 0 AS rejected
    FROM {{monthly_priced_rows}}
    GROUP BY row_id
)
SELECT dest, count(*) AS parcel_rows,
       count(*) FILTER (n.amount > o.amount) AS dearer,
       count(*) FILTER (n.amount < o.amount) AS cheaper,
       sum(o.amount) AS old_total, sum(n.amount) AS new_total,
       count(*) FILTER (o.rejected) AS old_unpriced, count(*) FILTER (n.rejected) AS new_unpriced
FROM old_run o
JOIN new_run n USING (row_id)
GROUP BY dest
