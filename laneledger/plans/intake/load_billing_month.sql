WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (weight) FROM {{accepted_records}})
    ON COLUMNS(* EXCLUDE (file_name, line_no)) INTO NAME field VALUE cell
), readings AS (
    SELECT file_name, line_no, list(field) AS fields,
           map(fields, list(if(regexp_full_match(replace(cell, ',', ''), ' *[+-]?\d{1,18} *'),
                               TRY_CAST(replace(cell, ',', '') AS BIGINT), NULL))) AS whole,
           map(fields, list(if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+) *'),
                               TRY_CAST(cell AS DECIMAL(18, 2)), NULL))) AS fee,
           map(fields, list(if(regexp_full_match(cell, '\d{4}-\d\d-\d\d'),
                               TRY_CAST(cell AS DATE), NULL))) AS day,
           map(fields, list(if(regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
                               try_strptime(cell, '%Y-%m-%d %H:%M:%S'), NULL))) AS moment
    FROM cells
    GROUP BY file_name, line_no
), typed AS (
    SELECT r.* REPLACE (
        whole['shipper_id'] AS shipper_id, whole['delivery_type_id'] AS delivery_type_id,
        whole['parcel_size_id'] AS parcel_size_id, whole['script_id'] AS script_id,
        whole['script_version'] AS script_version, fee['delivery_fee'] AS delivery_fee,
        fee['cod_value'] AS cod_value, fee['cod_fee'] AS cod_fee,
        fee['insured_value'] AS insured_value, fee['insurance_fee'] AS insurance_fee,
        fee['rts_fee'] AS rts_fee, fee['handling_fee'] AS handling_fee,
        fee['total_fee'] AS total_fee, day['delivery_date'] AS delivery_date,
        moment['created_at'] AS created_at, moment['calculated_at'] AS calculated_at)
    FROM {{accepted_records}} r
    LEFT JOIN readings USING (file_name, line_no)
), busiest AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS first_day
    FROM typed
    WHERE created_at IS NOT NULL
    GROUP BY first_day
    ORDER BY count(*) DESC, first_day
    LIMIT 1
)
SELECT row_number() OVER (ORDER BY file_name, line_no)
           + (SELECT coalesce(max(row_id), 0) FROM shipments WHERE billing_month <> first_day)
           AS row_id,
       first_day AS billing_month, file_name AS source_file,
       coalesce(
           (SELECT min(received_at) FROM billing_file_arrivals WHERE file_name = typed.file_name),
           max(greatest(calculated_at, created_at)) OVER (PARTITION BY file_name),
           first_day
       ) AS received_at,
       typed.* EXCLUDE (file_name, line_no)
FROM typed, busiest
