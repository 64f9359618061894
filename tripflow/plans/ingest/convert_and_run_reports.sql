WITH trips AS ($delivered_trips), zones AS ($delivered_zones)
SELECT 'zone_pairs' AS report, pickup_zone AS label, dropoff_zone AS second_label, total_trips
FROM ($zone_pair_flows)
UNION ALL
SELECT 'intra_borough', borough, NULL, total_trips FROM ($intra_borough_trips)
UNION ALL
SELECT 'night', CAST(vendor_id AS VARCHAR), NULL, night_trips FROM ($night_trips)
