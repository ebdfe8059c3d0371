-- The number of shipments on each lane.
SELECT origin, dest, count(*) AS traffic FROM shipments GROUP BY ALL
