-- Coordinate trips with their position flags, great-circle km and wall-clock duration.
SELECT
    *,
    CASE WHEN located THEN $haversine_km END AS km,
    $trip_seconds AS seconds,
    $trip_seconds / 60 AS minutes
FROM (
    SELECT
        *,
        coalesce(
            isfinite(pickup_longitude) AND pickup_longitude <> 0
            AND isfinite(pickup_latitude) AND pickup_latitude <> 0, false
        ) AS pickup_located,
        coalesce(
            pickup_located AND isfinite(dropoff_longitude) AND dropoff_longitude <> 0
            AND isfinite(dropoff_latitude) AND dropoff_latitude <> 0, false
        ) AS located,
        coalesce(abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90, false) AS pickup_in_range,
        coalesce(pickup_in_range AND abs(dropoff_longitude) <= 180 AND abs(dropoff_latitude) <= 90, false) AS in_range
    FROM trips_gps
)
