WITH per_parcel AS (
    SELECT row_id, shipper_id, any_value(delivery_fee + coalesce(rts_fee, 0)) AS billed,
           sum(amount) AS repriced, billed IS NOT NULL AND repriced IS NOT NULL AS comparable
    FROM {{priced_rows}}
    GROUP BY row_id, shipper_id
)
SELECT shipper_id,
       count(*) FILTER (comparable) AS compared, count(*) FILTER (NOT comparable) AS skipped,
       count(*) FILTER (billed > repriced) AS overbilled,
       count(*) FILTER (billed < repriced) AS underbilled,
       coalesce(sum(billed) FILTER (comparable), 0) AS billed_total,
       coalesce(sum(repriced) FILTER (comparable), 0) AS repriced_total,
       billed_total - repriced_total AS credit_due
FROM per_parcel
GROUP BY shipper_id
