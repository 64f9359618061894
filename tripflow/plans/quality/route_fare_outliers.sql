SELECT
    vendorid AS vendor_id, tpep_pickup_datetime AS pickup_time,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, fare_amount,
    quantile_disc(fare_amount, 0.5) OVER route AS median_fare,
    count(*) OVER route AS route_trips
FROM trips
WHERE ratecodeid = 1 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND fare_amount > 0
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY fare_amount > 2 * median_fare
