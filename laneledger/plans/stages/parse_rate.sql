SELECT row_id, tier, rate_text, rate_used FROM {{priced_rows}}
