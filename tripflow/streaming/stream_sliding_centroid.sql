WITH placed AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTES, tpep_pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        pickup_longitude, pickup_latitude
    FROM ($gps_measures)
    WHERE pickup_located AND pickup_in_range AND tpep_pickup_datetime IS NOT NULL
)
SELECT window_start, count(*) AS pickups, avg(pickup_longitude) AS avg_longitude, avg(pickup_latitude) AS avg_latitude
FROM placed
GROUP BY ALL
