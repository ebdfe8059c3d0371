SELECT row_id, status, intra_flag, base_charge, return_charge, amount FROM {{priced_rows}}
