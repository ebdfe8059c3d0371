-- Each billing month, with the last one before it that has shipments.
SELECT billing_month, lag(billing_month) OVER (ORDER BY billing_month) AS previous_month
FROM (SELECT DISTINCT billing_month FROM shipments)
