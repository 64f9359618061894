WITH waits AS (
    SELECT
        arrival.dolocationid AS location_id,
        date_diff('microsecond', arrival.tpep_dropoff_datetime, departure.tpep_pickup_datetime) / 60e6 AS minutes
    FROM trips AS arrival
    ASOF LEFT JOIN trips AS departure
        ON departure.pulocationid = arrival.dolocationid
        AND arrival.tpep_dropoff_datetime < departure.tpep_pickup_datetime
    WHERE arrival.dolocationid IS NOT NULL AND arrival.tpep_dropoff_datetime IS NOT NULL
)
SELECT
    location_id, count(*) AS dropoffs, count(*) FILTER (minutes <= 60) AS served_dropoffs,
    avg(minutes) FILTER (minutes <= 60) AS avg_wait_min
FROM waits
GROUP BY ALL
