WITH charged AS (
    SELECT pricing_region, row_id, sum(amount) AS amount
    FROM {{priced_rows}}
    WHERE base_charge IS NOT NULL
    GROUP BY pricing_region, row_id
)
SELECT pricing_region,
       CAST(row_number() OVER (PARTITION BY pricing_region ORDER BY md5('audit:' || row_id), row_id)
            AS INTEGER) AS draw_no,
       row_id, amount, count(*) OVER (PARTITION BY pricing_region) AS region_parcels
FROM charged
QUALIFY draw_no <= 50
