SELECT row_id, origin, dest, origin || dest AS lane_key FROM shipments
