WITH checked AS (
    SELECT row_id, source_file, unnest([
        if(coalesce(trim(tracking_id, ' '), '') = '', 'missing_tracking_id', NULL),
        if(coalesce(trim(status, ' '), '') = '', 'missing_status', NULL),
        if(coalesce(trim(origin, ' '), '') = '' OR coalesce(trim(dest, ' '), '') = '',
           'missing_place', NULL),
        if(weight IS NULL, 'missing_weight', NULL),
        if(weight <= 0, 'nonpositive_weight', NULL),
        if(status <> 'Returned to Sender' AND {{loose_key}} = 'RETURNED TO SENDER',
           'return_lookalike', NULL),
        if(delivery_date < CAST(created_at AS DATE), 'delivered_before_created', NULL),
        if(total_fee <> list_sum([0, delivery_fee, cod_fee, insurance_fee, rts_fee, handling_fee]),
           'total_mismatch', NULL)
    ]) AS rule_name
    FROM (SELECT *, status AS key_text FROM shipments)
)
SELECT row_id, rule_name, source_file FROM checked WHERE rule_name IS NOT NULL
