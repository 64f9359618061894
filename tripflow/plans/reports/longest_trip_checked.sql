SELECT
    vendorid AS vendor_id,
    CASE WHEN km <= 50 AND minutes >= 10 THEN km ELSE 0 END AS distance_km,
    CASE WHEN km <= 50 AND minutes >= 10 THEN minutes ELSE 0 END AS duration_min
FROM ($gps_measures)
WHERE located AND in_range
QUALIFY row_number() OVER (PARTITION BY vendorid ORDER BY distance_km DESC, duration_min) = 1
