SELECT row_id, status, intra_flag, base_charge FROM {{priced_rows}} WHERE NOT surcharged
