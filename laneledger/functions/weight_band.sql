-- The whole weight that weight rounds to.
CASE WHEN weight IS NOT NULL
     THEN CAST(greatest(1, ceil(CAST(weight AS DECIMAL(20, 6)) - 0.3)) AS BIGINT) END
