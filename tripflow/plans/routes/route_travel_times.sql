SELECT
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, count(*) AS total_trips,
    quantile_cont(minutes, 0.5) AS median_min, quantile_cont(minutes, 0.9) AS p90_min
FROM (SELECT *, $trip_seconds / 60 AS minutes FROM trips)
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND minutes > 0 AND minutes < 1000
GROUP BY ALL
