WITH counts AS (
    SELECT
        locationid AS location_id, borough, count(*) AS total_trips,
        count(*) FILTER (hour(tpep_pickup_datetime) NOT BETWEEN 7 AND 22) AS night_trips
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE tpep_pickup_datetime IS NOT NULL AND borough NOT IN ('Unknown', 'N/A')
    GROUP BY ALL
)
SELECT
    *, night_trips / total_trips AS night_share,
    night_share / nullif(sum(night_trips) OVER same / sum(total_trips) OVER same, 0) AS night_index
FROM counts
WINDOW same AS (PARTITION BY borough)
