SELECT source_file, tracking_id, status, weight, origin, dest, row_id FROM shipments
UNION ALL BY NAME
SELECT file_name AS source_file, tracking_id, status, weight, origin, dest, line_no
FROM {{accepted_records}}
