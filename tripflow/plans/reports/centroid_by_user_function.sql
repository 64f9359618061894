SELECT
    CAST(24 * (isodow(tpep_pickup_datetime) - 1) + hour(tpep_pickup_datetime) AS INTEGER) AS time_bucket,
    count(*) AS total_trips,
    avg(pickup_longitude) AS avg_longitude,
    avg(pickup_latitude) AS avg_latitude
FROM ($gps_measures)
WHERE pickup_located
GROUP BY ALL
