SELECT
    borough, vendorid AS vendor_id, count(*) AS total_trips,
    count(*) FILTER (hour(tpep_pickup_datetime) NOT BETWEEN 7 AND 22) AS night_trips,
    sum(fare_amount) AS fare, sum(tip_amount) AS tips, sum(total_amount) AS total_revenue
FROM trips JOIN zones ON locationid = pulocationid
GROUP BY ALL
