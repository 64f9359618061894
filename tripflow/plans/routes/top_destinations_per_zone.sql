SELECT
    pickup_location_id,
    CAST(row_number() OVER (PARTITION BY pickup_location_id ORDER BY count(*) DESC, dropoff_location_id) AS INTEGER)
        AS place,
    dropoff_location_id, dropoff_zone, count(*) AS total_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS share
FROM ($trips_with_route)
WHERE pickup_location_id <> dropoff_location_id
GROUP BY pickup_location_id, dropoff_location_id, dropoff_zone
QUALIFY place <= 3
