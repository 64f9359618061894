WITH RECURSIVE edges AS MATERIALIZED (
    SELECT
        CAST([floor(pickup_longitude * 500), floor(pickup_latitude * 500)] AS BIGINT[]) AS origin,
        CAST([floor(dropoff_longitude * 500), floor(dropoff_latitude * 500)] AS BIGINT[]) AS destination,
        quantile_disc(seconds, 0.5) AS length, count(*) AS trip_count
    FROM ($gps_measures)
    WHERE located AND in_range AND seconds > 0 AND seconds < 60000
    GROUP BY origin, destination
    HAVING origin <> destination
),
reached (cell, cost) USING KEY (cell) AS (
    (SELECT origin, CAST(0 AS BIGINT) FROM edges GROUP BY origin ORDER BY sum(trip_count) DESC, origin LIMIT 1)
    UNION ALL
    SELECT destination, min(changed.cost + length)
    FROM reached AS changed
    JOIN edges ON origin = changed.cell
    LEFT JOIN recurring.reached AS known ON known.cell = destination
    WHERE known.cost IS NULL OR changed.cost + length < known.cost
    GROUP BY destination
)
SELECT cell[1] AS cell_x, cell[2] AS cell_y, cost AS travel_seconds FROM reached
