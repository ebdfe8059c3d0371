SELECT billing_month, pricing_region, count(*) AS row_count,
       sum(base_charge) AS base_total, sum(amount) AS amount_total
FROM {{monthly_priced_rows}}
WHERE base_charge IS NOT NULL
GROUP BY billing_month, pricing_region
