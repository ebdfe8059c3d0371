WITH months AS (
    SELECT billing_month, pricing_region, count(*) AS row_count,
           sum(billed_weight) AS weight_total, sum(base_charge) AS base_total,
           CAST(weight_total AS DOUBLE) / row_count AS mean_weight,
           CAST(base_total AS DOUBLE) / nullif(weight_total, 0) AS mean_rate
    FROM {{monthly_priced_rows}}
    WHERE base_charge IS NOT NULL
    GROUP BY billing_month, pricing_region
)
SELECT m.billing_month, m.pricing_region, m.row_count, m.weight_total, m.base_total,
       m.row_count / p.row_count AS volume_factor,
       m.mean_weight / nullif(p.mean_weight, 0) AS weight_factor,
       m.mean_rate / nullif(p.mean_rate, 0) AS rate_factor
FROM months m
JOIN {{previous_months}} c ON c.billing_month = m.billing_month
LEFT JOIN months p ON p.pricing_region = m.pricing_region AND p.billing_month = c.previous_month
