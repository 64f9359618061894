SELECT
    coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS pickup_month, count(*) AS stored_rows,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
    sum(total_amount) AS total_revenue
FROM trips
GROUP BY ALL
