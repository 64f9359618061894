WITH records AS (
    SELECT
        *,
        CASE
            WHEN NOT well_formed THEN 'malformed'
            WHEN row_number() OVER (
                PARTITION BY
                    well_formed, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
                    ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax,
                    tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee
                ORDER BY file_name, line_no
            ) > 1 THEN 'repeat'
            WHEN (
                total_amount IS NOT NULL AND tpep_pickup_datetime <= tpep_dropoff_datetime
                AND pulocationid IN (SELECT locationid FROM zones) AND dolocationid IN (SELECT locationid FROM zones)
            ) IS NOT true THEN 'invalid'
        END AS fault
    FROM ($delivered_trips)
), turns AS (
    SELECT
        *,
        (fault, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(total_amount))
            AS same_trip,
        row_number() OVER (PARTITION BY same_trip, total_amount ORDER BY file_name, line_no) AS turn
    FROM records
), judged AS (
    SELECT
        file_name, line_no,
        CASE WHEN well_formed THEN total_amount END AS amount,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN count(*) OVER (PARTITION BY same_trip, turn) = 2 THEN 'cancelled'
            WHEN total_amount < 0 THEN 'open_refund'
            ELSE 'published'
        END AS verdict
    FROM turns
)
SELECT file_name, coalesce(verdict, 'skipped') AS outcome, count(*) AS total_lines, sum(amount) AS total_amount
FROM trips_csv LEFT JOIN judged USING (file_name, line_no)
GROUP BY ALL
