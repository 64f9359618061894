SELECT vendorid AS vendor_id, max(km) AS distance_km, first(minutes ORDER BY km DESC, minutes) AS duration_min
FROM ($gps_measures)
WHERE km > 0 AND km < 50 AND minutes > 0 AND minutes < 1000
GROUP BY ALL
