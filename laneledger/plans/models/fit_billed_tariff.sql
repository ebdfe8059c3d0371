WITH fits AS (
    SELECT from_zone, to_zone, count(*) AS row_count,
           row_count >= 10 AND count(DISTINCT weight) > 1 AS can_fit,
           count(DISTINCT delivery_fee) > 1 AS fees_vary,
           regr_intercept(delivery_fee, weight) AS intercept,
           regr_slope(delivery_fee, weight) AS slope, regr_r2(delivery_fee, weight) AS explained
    FROM shipments
    WHERE from_zone IS NOT NULL AND to_zone IS NOT NULL AND delivery_fee IS NOT NULL AND weight > 0
    GROUP BY from_zone, to_zone
)
SELECT from_zone, to_zone, row_count, if(can_fit, intercept, NULL) AS fixed_fee,
       if(can_fit, slope, NULL) AS fee_per_unit,
       if(can_fit AND fees_vary, explained, NULL) AS r_squared
FROM fits
