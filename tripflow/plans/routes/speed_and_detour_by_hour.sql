SELECT
    CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
    count(*) AS total_trips,
    60 * sum(km) / sum(minutes) AS speed_kmh,
    sum(trip_distance) * 1.609344 / sum(km) AS detour_ratio
FROM ($gps_measures)
WHERE in_range AND km > 0 AND km < 50 AND minutes > 0 AND minutes < 1000
    AND trip_distance > 0 AND trip_distance <= 100
GROUP BY ALL
