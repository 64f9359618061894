WITH RECURSIVE dense AS MATERIALIZED (
    SELECT
        CAST(floor(pickup_longitude * 1000) AS BIGINT) AS cell_x,
        CAST(floor(pickup_latitude * 1000) AS BIGINT) AS cell_y,
        count(*) AS pickups
    FROM ($gps_measures)
    WHERE pickup_located AND pickup_in_range
    GROUP BY cell_x, cell_y
    QUALIFY count(*) >= 2 AND count(*) * 20000 >= sum(count(*)) OVER ()
),
touching AS MATERIALIZED (
    SELECT [one.cell_x, one.cell_y] AS cell, [other.cell_x, other.cell_y] AS neighbour
    FROM dense AS one
    JOIN dense AS other
        ON other.cell_x BETWEEN one.cell_x - 1 AND one.cell_x + 1
        AND other.cell_y BETWEEN one.cell_y - 1 AND one.cell_y + 1
),
regions (cell, region) USING KEY (cell) AS (
    SELECT [cell_x, cell_y], [cell_x, cell_y] FROM dense
    UNION ALL
    SELECT touching.neighbour, min(changed.region)
    FROM regions AS changed
    JOIN touching ON touching.cell = changed.cell
    JOIN recurring.regions AS known ON known.cell = touching.neighbour AND changed.region < known.region
    GROUP BY touching.neighbour
)
SELECT
    cell_x, cell_y, pickups, region[1] AS region_x, region[2] AS region_y,
    count(*) OVER (PARTITION BY region) AS region_cells,
    CAST(sum(pickups) OVER (PARTITION BY region) AS BIGINT) AS region_pickups
FROM dense JOIN regions ON cell = [cell_x, cell_y]
