SELECT row_id, weight,
       CAST(if(n >= 1 AND weight <= n + 0.3, {{weight_band}}, weight) AS DECIMAL(18, 6))
           AS billed_weight,
       CAST({{weight_band}} AS DECIMAL(19, 6)) AS fully_rounded,
       billed_weight IS DISTINCT FROM fully_rounded AS escaped
FROM (SELECT *, floor(max(weight) OVER ()) AS n FROM shipments)
