SELECT
    pickup_borough, dropoff_borough, count(*) AS total_trips, sum(total_amount) AS total_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share
FROM ($trips_with_route)
WHERE pickup_borough NOT IN ('Unknown', 'N/A') AND dropoff_borough NOT IN ('Unknown', 'N/A')
GROUP BY pickup_borough, dropoff_borough
