WITH trips_gps AS (
    SELECT
        fields[1] AS vendorid,
        CASE WHEN strftime(times[2], '%Y-%m-%d %H:%M:%S') = fields[2] THEN times[2] END AS tpep_pickup_datetime,
        CASE WHEN strftime(times[3], '%Y-%m-%d %H:%M:%S') = fields[3] THEN times[3] END AS tpep_dropoff_datetime,
        numbers[6] AS pickup_longitude, numbers[7] AS pickup_latitude,
        numbers[10] AS dropoff_longitude, numbers[11] AS dropoff_latitude
    FROM ($field_readings)
    WHERE source_table = 'trips_gps_csv' AND is_data AND contains(fields[2], ' ') AND contains(fields[3], ' ')
        AND 0 NOT IN (numbers[6], numbers[7], numbers[10], numbers[11])
        AND abs(numbers[6]) <= 180 AND abs(numbers[7]) <= 90 AND abs(numbers[10]) <= 180 AND abs(numbers[11]) <= 90
)
$longest_trip_checked
