SELECT
    borough, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS card_trips,
    count(*) FILTER (tip_amount > 0) AS tipped_trips,
    CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(fare_amount) AS DOUBLE) AS tip_rate
FROM trips JOIN zones ON locationid = pulocationid
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0 AND tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
