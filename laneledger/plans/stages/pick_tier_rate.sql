SELECT row_id, tier, rate_text FROM {{priced_rows}}
