SELECT
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pulocationid AS location_id, count(*) AS total_trips,
    count(*) FILTER (store_and_fwd_flag = 'Y') AS late_trips, coalesce(sum(total_amount), 0) AS total_revenue
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY ALL
