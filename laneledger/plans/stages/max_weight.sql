SELECT max(weight) AS heaviest FROM shipments
