SELECT row_id, dest_island, reject_reason, bucket FROM {{priced_rows}}
