-- The rows of the workbook, with null for the cells that hold no value.
SELECT sheet_name, row_no,
       list_transform(cells, lambda cell: if(list_contains({{missing_marks}}, cell), NULL, cell))
           AS cells
FROM lookup_sheets
