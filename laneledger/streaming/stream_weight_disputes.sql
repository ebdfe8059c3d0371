SELECT DISTINCT row_id, result_id, item_no, tracking_id,
       f.weight AS finance_weight, o.weight AS ops_weight, o.band - f.band AS band_gap
FROM (SELECT *, {{weight_band}} AS band FROM shipments) f
JOIN (SELECT *, {{weight_band}} AS band FROM {{json_result_rows}}) o USING (tracking_id)
WHERE o.band <> f.band
  AND retrieved_at BETWEEN received_at - INTERVAL 336 HOUR AND received_at + INTERVAL 336 HOUR
