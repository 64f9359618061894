WITH failures AS (
    SELECT
        vendorid NOT IN (1, 2, 6, 7) AS vendor,
        ratecodeid NOT BETWEEN 1 AND 6 AND ratecodeid <> 99 AS rate_code,
        payment_type NOT BETWEEN 0 AND 6 AS payment,
        store_and_fwd_flag NOT IN ('Y', 'N') AS flag,
        (tpep_dropoff_datetime >= tpep_pickup_datetime) IS NOT TRUE AS times,
        (isfinite(trip_distance) AND trip_distance > 0) IS NOT TRUE AS distance,
        (pulocationid IN (SELECT locationid FROM zones) AND dolocationid IN (SELECT locationid FROM zones))
            IS NOT TRUE AS "zone"
    FROM trips
),
counts AS (
    SELECT count(*) AS checked_rows, count(nullif(COLUMNS(*), false))
    FROM (SELECT *, vendor OR rate_code OR payment OR flag OR times OR distance OR "zone" AS "any" FROM failures)
)
SELECT rule_name, failed_rows, checked_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE failed_rows)
