SELECT row_id, weight FROM shipments WHERE {{weight_band}} = 2
