SELECT row_id, tier, rate_text, replace(rate_text, ',', '') AS rate_digits FROM {{priced_rows}}
