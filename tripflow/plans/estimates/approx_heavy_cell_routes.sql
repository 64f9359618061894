WITH routes AS (
    SELECT
        CAST(floor(pickup_longitude * 100) AS BIGINT) AS pickup_x,
        CAST(floor(pickup_latitude * 100) AS BIGINT) AS pickup_y,
        CAST(floor(dropoff_longitude * 100) AS BIGINT) AS dropoff_x,
        CAST(floor(dropoff_latitude * 100) AS BIGINT) AS dropoff_y,
        count(*) AS approx_trips
    FROM ($gps_measures)
    WHERE located AND in_range
    GROUP BY ALL
)
SELECT
    CAST(row_number() OVER (ORDER BY approx_trips DESC, pickup_x, pickup_y, dropoff_x, dropoff_y) AS INTEGER) AS place,
    *
FROM routes
QUALIFY place <= 20
