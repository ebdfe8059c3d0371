SELECT file_name, line_no, CAST(list_count(cells[:36]) AS INTEGER) AS kept_values,
       CAST(list_count(cells[37:]) AS INTEGER) AS cropped_values
FROM {{billing_records}}
