SELECT bucket, row_position, row_id, surcharged FROM {{assign_chunks}}
