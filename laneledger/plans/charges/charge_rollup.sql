SELECT CAST(3 - bit_count(grouping(pricing_region, province, dest)) AS INTEGER) AS depth,
       pricing_region, province, dest,
       count(*) AS row_count, count(DISTINCT shipper_id) AS shippers,
       sum(billed_weight) AS weight_total, sum(amount) AS amount_total
FROM {{priced_rows}}
WHERE base_charge IS NOT NULL
GROUP BY ROLLUP (pricing_region, province, dest)
HAVING count(*) > 0
