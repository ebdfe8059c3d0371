SELECT billing_month, band, count(*) AS parcel_rows, sum(weight) AS total_weight,
       sum(greatest(band - weight, 0)) AS weight_added,
       sum(greatest(weight - band, 0)) AS weight_forgiven,
       sum(count(*)) OVER (PARTITION BY billing_month ORDER BY band)
           / sum(count(*)) OVER (PARTITION BY billing_month) AS cumulative_share
FROM (SELECT *, {{weight_band}} AS band FROM shipments WHERE weight IS NOT NULL)
GROUP BY billing_month, band
