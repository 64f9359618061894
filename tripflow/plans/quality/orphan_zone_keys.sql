WITH trip_ends AS (
    SELECT 'pickup' AS trip_end, pulocationid AS location_id, total_amount FROM trips
    UNION ALL
    SELECT 'dropoff', dolocationid, total_amount FROM trips
)
SELECT trip_end, location_id, count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM trip_ends ANTI JOIN zones ON locationid = location_id
GROUP BY ALL
