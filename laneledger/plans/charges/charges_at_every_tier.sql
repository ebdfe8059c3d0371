WITH matches AS (
    SELECT pricing_region, unnest([0, 1, 2, 3, 4, 5]) AS tier, unnest(rates) AS rate,
           rates[1] AS existing_rate,
           CAST(billed_weight AS DECIMAL(19, 6))
               * if(status = 'Returned to Sender' AND intra_flag = 'No', 1.25, 1.00) AS units
    FROM shipments
    JOIN {{round_weight}} USING (row_id)
    JOIN {{parsed_lanes}} USING (origin, dest)
    WHERE billed_weight IS NOT NULL
)
SELECT pricing_region, tier, count(rate) AS priced_rows, count(*) - count(rate) AS bad_rate_rows,
       coalesce(sum(units * rate), 0) AS amount_total,
       coalesce(sum(units * (existing_rate - rate)), 0) AS saving
FROM matches
GROUP BY pricing_region, tier
