SELECT file_name, line_no, line_text FROM {{billing_records}} WHERE list_count(cells) > 0
