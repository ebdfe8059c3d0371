SELECT billing_month, shipper_id, arg_max(billing_name, row_id) AS billing_name,
       count(DISTINCT row_id) AS parcels, count(base_charge) AS charged_rows,
       count(*) - count(base_charge) AS uncharged_rows,
       coalesce(sum(base_charge), 0) AS base_total,
       coalesce(sum(return_charge - base_charge), 0) AS surcharge_total,
       round(base_total + surcharge_total, 2) AS amount_due
FROM {{monthly_priced_rows}}
GROUP BY billing_month, shipper_id
