WITH cells AS (
    SELECT
        CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
        CAST(floor(pickup_longitude * 200) AS BIGINT) AS cell_x,
        CAST(floor(pickup_latitude * 200) AS BIGINT) AS cell_y,
        count(*) AS pickups, avg(pickup_longitude) AS avg_longitude, avg(pickup_latitude) AS avg_latitude
    FROM ($gps_measures)
    WHERE pickup_located AND pickup_in_range AND tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT
    hour_of_day,
    CAST(row_number() OVER (PARTITION BY hour_of_day ORDER BY pickups DESC, cell_x, cell_y) AS INTEGER) AS place,
    * EXCLUDE (hour_of_day)
FROM cells
QUALIFY place <= 10
