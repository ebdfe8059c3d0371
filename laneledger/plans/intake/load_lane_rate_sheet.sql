WITH header AS (
    SELECT cells[:18] AS names FROM lookup_sheets WHERE sheet_name = 'rates' AND row_no = 2
), aligned AS (
    SELECT row_no,
           list_transform(
               ['Ori L2 Name', 'Dest L2 Name', 'Existing Rate', 'Tier 1 Rate', 'Tier 2 Rate',
                'Tier 3 Rate', 'Tier 4 Rate', 'Tier 5 Rate', 'Region Grouping for Vol Tier',
                'Intra Jawo?'],
               lambda name: coalesce(cells[list_position(names, name)], '')) AS v
    FROM lookup_sheets, header
    WHERE sheet_name = 'rates' AND row_no > 2
)
SELECT row_no, v[1] AS origin, v[2] AS dest, v[3] AS rate_0, v[4] AS rate_1, v[5] AS rate_2,
       v[6] AS rate_3, v[7] AS rate_4, v[8] AS rate_5, v[9] AS pricing_region, v[10] AS intra_flag,
       origin || dest AS lane_key
FROM aligned
