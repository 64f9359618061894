SELECT
    vendorid AS vendor_id, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time,
    total_amount,
    pulocationid AS pickup_location_id, origin.borough AS pickup_borough,
    origin.zone_name AS pickup_zone, origin.service_zone AS pickup_service_zone,
    dolocationid AS dropoff_location_id, destination.borough AS dropoff_borough,
    destination.zone_name AS dropoff_zone, destination.service_zone AS dropoff_service_zone
FROM trips
JOIN zones AS origin ON origin.locationid = pulocationid
JOIN zones AS destination ON destination.locationid = dolocationid
