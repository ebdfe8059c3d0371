-- The unquoted cells of every line of the billing files.
WITH lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM billing_lines
    WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
)
SELECT *,
       list_transform(
           regexp_extract_all(
               if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) || ',',
               '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
       ) AS texts
FROM lines
