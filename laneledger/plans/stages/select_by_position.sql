SELECT row_no, cells[10] AS dest, cells[11] AS volume_region,
       (SELECT count(*) FROM shipments s WHERE s.dest IS NOT DISTINCT FROM cells[10]) AS parcel_rows
FROM {{sheet_values}}
WHERE sheet_name = 'regions' AND row_no > 1
