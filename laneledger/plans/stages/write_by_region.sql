-- An empty field reads back as null.
SELECT bucket, row_id, nullif(customer_name, '') AS customer_name, base_charge, return_charge
FROM {{priced_rows}}
