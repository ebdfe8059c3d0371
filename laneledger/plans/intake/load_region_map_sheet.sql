SELECT DISTINCT cells[10] AS dest, cells[11] AS volume_region
FROM {{sheet_values}}
WHERE sheet_name = 'regions' AND row_no > 1
