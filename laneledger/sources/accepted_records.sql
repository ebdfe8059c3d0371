-- The accepted records of the billing files, under the extract's column names.
WITH aligned AS (
    SELECT file_name, line_no,
           list_transform({{extract_headers}}, lambda name: cells[list_position(header[:36], name)])
               AS v,
           v[13] AS weight_text
    FROM {{billing_records}}
    WHERE len(cells) <= len(header) AND list_count(cells) > 0
)
SELECT file_name, line_no,
       v[1] AS shipper_id, v[2] AS shipper_name, v[3] AS billing_name, v[4] AS tracking_id,
       v[5] AS order_ref, v[6] AS status, v[7] AS customer_name, v[8] AS delivery_type,
       v[9] AS delivery_type_id, v[10] AS service_type, v[11] AS service_level,
       v[12] AS parcel_size_id, {{weight_value}} AS weight, v[14] AS created_at,
       v[15] AS delivery_date, v[16] AS origin, v[17] AS from_zone, v[18] AS origin_hub,
       v[19] AS province, v[20] AS dest, v[21] AS district, v[22] AS postcode, v[23] AS to_zone,
       v[24] AS dest_hub, v[25] AS delivery_fee, v[26] AS cod_value, v[27] AS cod_fee,
       v[28] AS insured_value, v[29] AS insurance_fee, v[30] AS rts_fee, v[31] AS handling_fee,
       v[32] AS total_fee, v[33] AS script_id, v[34] AS script_version, v[35] AS calculated_at
FROM aligned
