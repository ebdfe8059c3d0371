SELECT row_id, CAST({{weight_band}} AS DECIMAL(19, 6)) AS billed_weight, rates[1] AS rate_used,
       CAST(billed_weight * rate_used AS DECIMAL(31, 6)) AS base_charge,
       CAST(if(status = 'Returned to Sender' AND intra_flag = 'No', base_charge * 1.25, NULL)
            AS DECIMAL(35, 8)) AS return_charge,
       CASE WHEN rates IS NULL THEN 'no_lane' WHEN rate_used IS NULL THEN 'bad_rate' END
           AS reject_reason
FROM shipments
LEFT JOIN {{parsed_lanes}} USING (origin, dest)
