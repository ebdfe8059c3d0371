WITH lists AS (
    SELECT *, json_extract(if(json_valid(body), body, NULL), '$.query_result.data.rows[*]') AS items
    FROM query_results
), items AS (
    SELECT result_id, query_id, retrieved_at,
           CAST(generate_subscripts(items, 1) AS INTEGER) AS item_no, unnest(items) AS item
    FROM lists
)
SELECT result_id, query_id, retrieved_at, item_no,
       if(json_type(item, '$.tracking_id') = 'VARCHAR', item ->> '$.tracking_id', NULL)
           AS tracking_id,
       if(json_type(item, '$.status') = 'VARCHAR', item ->> '$.status', NULL) AS status,
       CASE WHEN json_type(item, '$.weight') = 'VARCHAR' THEN {{weight_value}}
            ELSE TRY_CAST(weight_text AS DECIMAL(18, 6)) END AS weight,
       if(json_type(item, '$.dest') = 'VARCHAR', item ->> '$.dest', NULL) AS dest
FROM (SELECT *, item ->> '$.weight' AS weight_text FROM items)
