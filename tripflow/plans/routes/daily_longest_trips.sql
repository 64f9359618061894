SELECT
    vendorid AS vendor_id, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST(rank() OVER (PARTITION BY vendorid, pickup_date ORDER BY trip_distance DESC) AS INTEGER) AS place,
    tpep_pickup_datetime AS pickup_time, trip_distance, total_amount
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL AND isfinite(trip_distance) AND trip_distance > 0
QUALIFY place <= 3
