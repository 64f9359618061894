SELECT
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS month_of_year,
    count(*) AS total_trips,
    avg(trip_distance) AS avg_distance
FROM ($delivered_trips)
WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance > 0
GROUP BY ALL
