SELECT vendorid AS vendor_id, count(*) AS night_trips
FROM trips
WHERE hour(tpep_pickup_datetime) IN (23, 0, 1, 2, 3, 4, 5, 6)
GROUP BY ALL
