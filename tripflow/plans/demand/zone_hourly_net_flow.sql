SELECT *, dropoffs - pickups AS net_inflow
FROM (
    SELECT
        location_id, CAST(hour_of_day AS INTEGER) AS hour_of_day,
        (SELECT count(*) FROM trips WHERE pulocationid = location_id AND hour(tpep_pickup_datetime) = hour_of_day)
            AS pickups,
        (SELECT count(*) FROM trips WHERE dolocationid = location_id AND hour(tpep_dropoff_datetime) = hour_of_day)
            AS dropoffs
    FROM (SELECT locationid AS location_id, unnest(range(24)) AS hour_of_day FROM zones)
)
