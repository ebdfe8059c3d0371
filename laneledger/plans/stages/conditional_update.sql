SELECT row_id, billed_weight AS weight FROM {{round_weight}}
