SELECT row_id, s.dest, volume_region
FROM shipments s
LEFT JOIN (SELECT DISTINCT * FROM region_map) m ON s.dest IS NOT DISTINCT FROM m.dest
