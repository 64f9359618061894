WITH timed AS (
    SELECT tpep_pickup_datetime AS opened, tpep_dropoff_datetime AS closed
    FROM trips
    WHERE closed > opened AND closed < opened + INTERVAL 1000 MINUTES
),
changes AS (
    SELECT unnest([opened, closed, CAST(CAST(closed AS DATE) AS TIMESTAMP)]) AS instant, unnest([1, -1, 0]) AS change
    FROM timed
),
levels AS (
    SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS under_way FROM changes GROUP BY instant
)
SELECT CAST(instant AS DATE) AS service_date, CAST(under_way AS BIGINT) AS peak_trips, instant AS peak_time
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY under_way DESC, instant) = 1
