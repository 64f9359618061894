SELECT
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
    avg(pickup_longitude) AS avg_longitude,
    avg(pickup_latitude) AS avg_latitude
FROM ($gps_measures)
WHERE pickup_located
GROUP BY ALL
