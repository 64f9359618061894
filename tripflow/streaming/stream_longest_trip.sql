SELECT vendorid AS vendor_id, km AS distance_km, minutes AS duration_min, tpep_pickup_datetime AS pickup_time
FROM ($gps_measures)
WHERE km > 0 AND km < 50 AND minutes > 0 AND minutes < 1000
QUALIFY row_number() OVER (PARTITION BY vendorid ORDER BY km DESC, minutes, tpep_pickup_datetime) = 1
