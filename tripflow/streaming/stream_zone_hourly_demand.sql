SELECT
    pulocationid AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
    count(*) AS pickups, sum(total_amount) AS total_revenue
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY ALL
