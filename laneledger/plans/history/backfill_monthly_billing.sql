SELECT billing_month, bucket, count(*) AS row_count,
       coalesce(sum(base_charge), 0) AS base_total, coalesce(sum(return_charge), 0) AS return_total
FROM {{monthly_priced_rows}}
GROUP BY billing_month, bucket
