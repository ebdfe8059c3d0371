-- The archive of the folder that billing_lines describes, if each of its rows is one record.
SELECT
    file_name,
    row_number() OVER in_file AS line_no,
    line_text,
    regexp_full_match(
        if(row_number() OVER in_file = 1, ltrim(line_text, chr(65279)), line_text) || ',',
        '(("([^"]|"")*"|[^",][^,]*|),)+'
    ) AS readable,
    coalesce(first_received, TIMESTAMP '2025-06-30') AS received_at
FROM billing_lines
LEFT JOIN (
    SELECT file_name, min(received_at) AS first_received FROM billing_file_arrivals GROUP BY ALL
) USING (file_name)
WINDOW in_file AS (PARTITION BY file_name ORDER BY billing_lines.line_no)
