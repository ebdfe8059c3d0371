WITH trials AS (
    SELECT *, greatest(1, ceil(CAST(weight AS DECIMAL(20, 6)) - allowance)) AS trial_weight
    FROM (SELECT *, unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5]) AS allowance FROM {{priced_rows}})
    WHERE base_charge IS NOT NULL
)
SELECT pricing_region, allowance, count(*) FILTER (trial_weight <> billed_weight) AS changed_rows,
       CAST(sum(trial_weight * rate_used) AS DECIMAL(38, 6)) AS trial_total,
       trial_total - sum(base_charge) AS difference
FROM trials
GROUP BY pricing_region, allowance
