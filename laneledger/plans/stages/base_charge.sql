SELECT row_id, billed_weight, rate_used, base_charge FROM {{priced_rows}}
