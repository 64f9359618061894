-- The data lines of the coordinate trip files as typed rows, beside their fields.
SELECT
    file_name, line_no, fields,
    integers[1] AS vendorid, times[2] AS tpep_pickup_datetime, times[3] AS tpep_dropoff_datetime,
    TRY_CAST(integers[4] AS INTEGER) AS passenger_count, numbers[5] AS trip_distance,
    numbers[6] AS pickup_longitude, numbers[7] AS pickup_latitude,
    TRY_CAST(integers[8] AS INTEGER) AS ratecodeid, nullif(fields[9], '') AS store_and_fwd_flag,
    numbers[10] AS dropoff_longitude, numbers[11] AS dropoff_latitude,
    TRY_CAST(integers[12] AS INTEGER) AS payment_type,
    amounts[13] AS fare_amount, amounts[14] AS extra, amounts[15] AS mta_tax, amounts[16] AS tip_amount,
    amounts[17] AS tolls_amount, amounts[18] AS improvement_surcharge, amounts[19] AS total_amount
FROM ($field_readings)
WHERE source_table = 'trips_gps_csv' AND is_data
