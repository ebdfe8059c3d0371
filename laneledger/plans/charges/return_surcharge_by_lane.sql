SELECT origin, dest, count(*) AS row_count, count(*) FILTER (returned) / count(*) AS return_share,
       count(*) FILTER (returned AND intra_flag = 'No') AS surcharged_rows,
       count(*) FILTER (returned AND intra_flag = 'Yes') AS exempt_rows,
       count(*) FILTER (returned AND coalesce(intra_flag, '') NOT IN ('Yes', 'No'))
           AS unflagged_rows,
       coalesce(sum(return_charge - base_charge), 0) AS surcharge_total
FROM (SELECT *, status = 'Returned to Sender' AS returned FROM {{priced_rows}})
WHERE reject_reason IS NULL
GROUP BY origin, dest
HAVING bool_or(returned)
