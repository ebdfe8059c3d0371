WITH keyed AS (
    SELECT *, {{loose_key}} AS parcel_key FROM (SELECT *, tracking_id AS key_text FROM shipments)
), marked AS (
    SELECT *, row_id > min(row_id) OVER (PARTITION BY parcel_key) AS is_extra
    FROM keyed
    WHERE parcel_key <> ''
)
SELECT parcel_key, count(*) AS row_count, count(DISTINCT tracking_id) AS spellings,
       count(DISTINCT source_file) AS files, count(DISTINCT billing_month) AS months,
       min(row_id) AS first_row_id,
       if(count(DISTINCT (status, weight, origin, dest, total_fee, calculated_at)) = 1,
          'identical', 'restated') AS kind,
       coalesce(sum(total_fee) FILTER (is_extra), 0) AS extra_fee
FROM marked
GROUP BY parcel_key
HAVING count(*) > 1
