SELECT pickup_borough AS borough, count(*) AS total_trips
FROM ($trips_with_route)
WHERE pickup_borough = dropoff_borough AND pickup_borough NOT IN ('Unknown', 'N/A')
GROUP BY ALL
