SELECT vendorid AS vendor_id, max(km) AS distance_km, first(minutes ORDER BY km DESC, minutes) AS duration_min
FROM ($gps_measures)
WHERE located
GROUP BY ALL
