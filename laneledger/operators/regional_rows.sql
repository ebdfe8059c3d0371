-- Each shipment once for every region that it counts for.
SELECT s.*, m.volume_region
FROM shipments s
JOIN (SELECT DISTINCT * FROM region_map) m ON s.dest IS NOT DISTINCT FROM m.dest
WHERE m.volume_region IS NOT NULL
