WITH eras AS (
    SELECT true AS gps, tpep_pickup_datetime, trip_distance, fare_amount, payment_type FROM trips_gps
    UNION ALL
    SELECT false, tpep_pickup_datetime, trip_distance, fare_amount, payment_type FROM trips
)
SELECT
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS month_of_year,
    count(*) FILTER (gps) AS gps_trips,
    count(*) FILTER (NOT gps) AS zoned_trips,
    zoned_trips / nullif(gps_trips, 0) AS trips_ratio,
    avg(trip_distance) FILTER (gps) AS gps_avg_distance,
    avg(trip_distance) FILTER (NOT gps) AS zoned_avg_distance,
    avg(fare_amount) FILTER (gps) AS gps_avg_fare,
    avg(fare_amount) FILTER (NOT gps) AS zoned_avg_fare,
    count(*) FILTER (gps AND payment_type = 1) / nullif(gps_trips, 0) AS gps_card_share,
    count(*) FILTER (NOT gps AND payment_type = 1) / nullif(zoned_trips, 0) AS zoned_card_share
FROM eras
WHERE tpep_pickup_datetime IS NOT NULL AND isfinite(trip_distance) AND trip_distance > 0
GROUP BY month_of_year
