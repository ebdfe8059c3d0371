SELECT row_id, status, intra_flag, base_charge, return_charge FROM {{priced_rows}} WHERE surcharged
