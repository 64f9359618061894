SELECT vendorid AS vendor_id, km AS distance_km, minutes AS duration_min
FROM ($gps_measures)
WHERE vendorid IS NOT NULL AND km < 50 AND minutes > 10
QUALIFY km = max(km) OVER (PARTITION BY vendorid)
