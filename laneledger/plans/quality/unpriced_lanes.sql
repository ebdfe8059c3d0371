SELECT origin, dest, reject_reason, count(*) AS parcels, min(row_id) AS first_row_id,
       coalesce(sum(weight), 0) AS total_weight, coalesce(sum(delivery_fee), 0) AS billed_fees
FROM (SELECT DISTINCT row_id, origin, dest, reject_reason, weight, delivery_fee
      FROM {{priced_rows}})
WHERE reject_reason IS NOT NULL
GROUP BY origin, dest, reject_reason
