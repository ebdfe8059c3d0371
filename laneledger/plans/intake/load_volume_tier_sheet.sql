WITH header AS (
    SELECT cells[:11] AS names FROM lookup_sheets WHERE sheet_name = 'tiers' AND row_no = 1
), typed AS (
    SELECT row_no, names, cells,
           list_transform(cells, lambda cell:
               CASE WHEN regexp_full_match(replace(cell, ',', ''), ' *[+-]?[0-9]{1,18} *')
                    THEN TRY_CAST(replace(cell, ',', '') AS BIGINT) END) AS numbers
    FROM {{sheet_values}}, header
    WHERE sheet_name = 'tiers' AND row_no > 1
)
SELECT row_no,
       cells[list_position(names, 'Dest Island')] AS dest_island,
       numbers[list_position(names, 'Tier 1')] AS tier_1,
       numbers[list_position(names, 'Tier 2')] AS tier_2,
       numbers[list_position(names, 'Tier 3')] AS tier_3,
       numbers[list_position(names, 'Tier 4')] AS tier_4,
       numbers[list_position(names, 'Tier 5')] AS tier_5
FROM typed
