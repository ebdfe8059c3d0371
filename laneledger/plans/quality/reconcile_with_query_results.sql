WITH operations AS (
    SELECT * FROM {{json_result_rows}}
    WHERE tracking_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tracking_id ORDER BY retrieved_at DESC, result_id DESC, item_no DESC) = 1
)
SELECT tracking_id,
       CASE WHEN f.row_id IS NULL THEN 'not_billed'
            WHEN o.status <> f.status THEN 'status_differs'
            WHEN o.weight <> f.weight THEN 'weight_differs' END AS finding,
       o.result_id, o.status AS ops_status, o.weight AS ops_weight,
       f.row_id, f.status AS finance_status, f.weight AS finance_weight
FROM operations o
LEFT JOIN {{upsert_recalculated_parcels}} f USING (tracking_id)
WHERE finding IS NOT NULL
