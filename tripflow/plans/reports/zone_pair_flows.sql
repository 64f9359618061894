SELECT pickup_zone, dropoff_zone, count(*) AS total_trips
FROM ($trips_with_route)
WHERE pickup_zone <> dropoff_zone AND pickup_borough NOT IN ('Unknown', 'N/A')
GROUP BY ALL
