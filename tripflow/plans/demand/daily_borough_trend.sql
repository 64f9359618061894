WITH daily AS (
    SELECT borough, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE tpep_pickup_datetime IS NOT NULL AND borough NOT IN ('Unknown', 'N/A')
    GROUP BY ALL
)
SELECT
    today.borough, today.pickup_date, today.total_trips,
    CAST(sum(past.total_trips) FILTER (today.pickup_date - past.pickup_date < 7) AS BIGINT) AS trips_7d,
    today.total_trips - coalesce(max(past.total_trips) FILTER (today.pickup_date - past.pickup_date = 7), 0)
        AS week_change
FROM daily AS today
JOIN daily AS past ON past.borough = today.borough AND today.pickup_date - past.pickup_date BETWEEN 0 AND 7
GROUP BY today.borough, today.pickup_date, today.total_trips
