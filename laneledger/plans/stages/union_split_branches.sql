SELECT * FROM {{return_charge}}
