WITH lanes AS (
    SELECT pricing_region, origin, dest, count(*) AS row_count, sum(amount) AS amount_total
    FROM {{priced_rows}}
    WHERE base_charge IS NOT NULL
    GROUP BY pricing_region, origin, dest
)
SELECT pricing_region,
       CAST(row_number() OVER (PARTITION BY pricing_region ORDER BY amount_total DESC, origin, dest)
            AS INTEGER) AS lane_rank,
       origin, dest, row_count, amount_total,
       amount_total / nullif(sum(amount_total) OVER (PARTITION BY pricing_region), 0)
           AS region_share
FROM lanes
QUALIFY lane_rank <= 10
