WITH rides AS MATERIALIZED (
    SELECT row_number() OVER () AS ride, *
    FROM (
        SELECT DISTINCT
            tpep_pickup_datetime AS start_time,
            [pickup_longitude, dropoff_longitude] AS longitudes, [pickup_latitude, dropoff_latitude] AS latitudes
        FROM ($gps_measures)
        WHERE located AND in_range AND tpep_pickup_datetime IS NOT NULL
    )
),
-- Two rows per pair of rides close in time: the way between their origins, and between their destinations.
ways AS (
    SELECT
        one.ride, other.ride AS partner, unnest([0.2, 0.5]) AS reach,
        unnest(one.longitudes) AS pickup_longitude, unnest(one.latitudes) AS pickup_latitude,
        unnest(other.longitudes) AS dropoff_longitude, unnest(other.latitudes) AS dropoff_latitude
    FROM rides AS one
    JOIN rides AS other
        ON other.start_time BETWEEN one.start_time - INTERVAL 300 SECONDS AND one.start_time + INTERVAL 300 SECONDS
    WHERE one.ride <> other.ride
),
partnered AS (SELECT ride FROM ways GROUP BY ride, partner HAVING bool_and($haversine_km <= reach))
SELECT
    CAST(start_time AS DATE) AS pickup_date, count(*) AS rides,
    count(*) FILTER (ride IN (SELECT ride FROM partnered)) AS shareable_rides
FROM rides
GROUP BY ALL
