-- The number in weight_text, if it is a plain decimal number that fits.
CASE WHEN regexp_full_match(weight_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
     THEN TRY_CAST(TRY_CAST(weight_text AS DECIMAL(38, 6)) AS DECIMAL(18, 6)) END
