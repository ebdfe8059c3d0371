WITH flagged AS (
    SELECT *, billing_month AS batch,
           received_at >= billing_month + INTERVAL 1 MONTH + INTERVAL 3 DAY AS is_late
    FROM shipments
), first_run AS (
    WITH parcels AS (SELECT * FROM flagged WHERE NOT is_late)
    SELECT row_id, sum(amount) AS amount FROM {{priced_batches}} GROUP BY row_id
), final_run AS (
    SELECT row_id, sum(amount) AS amount FROM {{monthly_priced_rows}} GROUP BY row_id
)
SELECT row_id, billing_month, is_late,
       coalesce(first_run.amount, 0) AS first_amount, coalesce(final_run.amount, 0) AS final_amount,
       final_amount - first_amount AS adjustment
FROM flagged
JOIN final_run USING (row_id)
LEFT JOIN first_run USING (row_id)
WHERE first_amount <> final_amount
