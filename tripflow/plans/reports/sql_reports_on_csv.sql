WITH lines AS (
    SELECT * FROM ($field_readings)
), headers AS (
    SELECT source_table, file_name, min_by([lower(f) FOR f IN fields], line_no) AS names
    FROM lines
    GROUP BY source_table, file_name
), bound AS (
    SELECT
        source_table,
        integers[list_position(names, 'vendorid')] AS vendorid,
        times[list_position(names, 'tpep_pickup_datetime')] AS tpep_pickup_datetime,
        times[list_position(names, 'tpep_dropoff_datetime')] AS tpep_dropoff_datetime,
        integers[list_position(names, 'pulocationid')] AS pulocationid,
        integers[list_position(names, 'dolocationid')] AS dolocationid,
        amounts[list_position(names, 'total_amount')] AS total_amount,
        numbers[list_position(names, 'pickup_longitude')] AS pickup_longitude,
        numbers[list_position(names, 'pickup_latitude')] AS pickup_latitude,
        numbers[list_position(names, 'dropoff_longitude')] AS dropoff_longitude,
        numbers[list_position(names, 'dropoff_latitude')] AS dropoff_latitude,
        integers[list_position(names, 'locationid')] AS locationid,
        nullif(fields[list_position(names, 'borough')], '') AS borough,
        nullif(fields[list_position(names, 'zone')], '') AS zone_name,
        nullif(fields[list_position(names, 'service_zone')], '') AS service_zone
    FROM lines JOIN headers USING (source_table, file_name)
), trips AS (
    SELECT * EXCLUDE (locationid, borough, zone_name, service_zone) FROM bound WHERE source_table = 'trips_csv'
), trips_gps AS (
    SELECT * FROM bound WHERE source_table = 'trips_gps_csv'
), zones AS (
    SELECT locationid, borough, zone_name, service_zone FROM bound WHERE source_table = 'zones_csv'
)
SELECT 'night' AS report, CAST(vendor_id AS VARCHAR) AS label, night_trips AS total_trips FROM ($night_trips)
UNION ALL BY NAME
SELECT 'intra_borough' AS report, borough AS label, total_trips FROM ($intra_borough_trips)
UNION ALL BY NAME
SELECT 'longest' AS report, CAST(vendor_id AS VARCHAR) AS label, distance_km, duration_min FROM ($longest_trip_bounded)
