SELECT
    vendorid AS vendor_id, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time,
    located AS has_position, in_range, km AS distance_km, minutes AS duration_min,
    CASE WHEN minutes > 0 THEN km / minutes END AS speed_km_per_min
FROM ($gps_measures)
