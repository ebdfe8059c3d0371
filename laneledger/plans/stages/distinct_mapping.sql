SELECT *, (SELECT count(*) FROM shipments s WHERE s.dest IS NOT DISTINCT FROM m.dest) AS parcel_rows
FROM (SELECT DISTINCT * FROM region_map) m
