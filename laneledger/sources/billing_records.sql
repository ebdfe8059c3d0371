-- Every record of the billing files, with its values and its file's header.
SELECT r.file_name, r.line_no, r.line_text, h.texts AS header,
       list_transform(r.texts, lambda cell: if(list_contains({{missing_marks}}, cell), NULL, cell))
           AS cells
FROM {{billing_cells}} r
JOIN {{billing_cells}} h ON h.file_name = r.file_name AND h.is_header
WHERE NOT r.is_header
