-- The number in rate_text, if it is a valid rate.
CASE WHEN regexp_full_match(replace(rate_text, ',', ''), ' *[+-]?[0-9]{1,12} *')
     THEN TRY_CAST(replace(rate_text, ',', '') AS BIGINT) END
