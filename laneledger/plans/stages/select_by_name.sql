SELECT row_id, tracking_id, status, weight, origin, dest FROM shipments
