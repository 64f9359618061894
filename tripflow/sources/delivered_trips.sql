-- The data lines of the zone-coded trip files as typed rows, and whether each is well formed.
SELECT
    * EXCLUDE (fields),
    len(fields) IN (19, 20)
    AND len(list_filter(fields, lambda f: f <> ''))
        = list_count([UNPACK(CAST(COLUMNS(* EXCLUDE (file_name, line_no, fields)) AS VARCHAR))]) AS well_formed
FROM (
    SELECT
        file_name, line_no, fields,
        integers[1] AS vendorid, times[2] AS tpep_pickup_datetime, times[3] AS tpep_dropoff_datetime,
        TRY_CAST(integers[4] AS INTEGER) AS passenger_count, numbers[5] AS trip_distance,
        TRY_CAST(integers[6] AS INTEGER) AS ratecodeid, nullif(fields[7], '') AS store_and_fwd_flag,
        integers[8] AS pulocationid, integers[9] AS dolocationid, TRY_CAST(integers[10] AS INTEGER) AS payment_type,
        amounts[11] AS fare_amount, amounts[12] AS extra, amounts[13] AS mta_tax, amounts[14] AS tip_amount,
        amounts[15] AS tolls_amount, amounts[16] AS improvement_surcharge, amounts[17] AS total_amount,
        amounts[18] AS congestion_surcharge, amounts[19] AS airport_fee, amounts[20] AS cbd_congestion_fee
    FROM ($field_readings)
    WHERE source_table = 'trips_csv' AND is_data
)
