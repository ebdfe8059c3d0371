WITH timed AS (
    SELECT tracking_id, status, weight,
           CASE WHEN regexp_full_match(calculated_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(calculated_at, '%Y-%m-%d %H:%M:%S') END AS calculated_at
    FROM {{accepted_records}}
    WHERE tracking_id IS NOT NULL
), incoming AS (
    SELECT * FROM timed
    QUALIFY row_number() OVER (
        PARTITION BY tracking_id
        ORDER BY calculated_at DESC NULLS LAST, weight DESC NULLS LAST, status DESC NULLS LAST) = 1
)
SELECT tracking_id,
       CASE WHEN s.tracking_id IS NULL THEN 'inserted'
            WHEN i.tracking_id IS NULL THEN 'untouched'
            WHEN i.calculated_at > coalesce(s.calculated_at, TIMESTAMP '-infinity') THEN 'updated'
            ELSE 'stale' END AS outcome,
       if(outcome IN ('inserted', 'updated'), i.status, s.status) AS status,
       if(outcome IN ('inserted', 'updated'), i.weight, s.weight) AS weight,
       if(outcome IN ('inserted', 'updated'), i.calculated_at, s.calculated_at) AS calculated_at
FROM {{upsert_recalculated_parcels}} s
FULL JOIN incoming i USING (tracking_id)
