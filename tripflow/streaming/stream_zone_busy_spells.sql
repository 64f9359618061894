WITH marked AS (
    SELECT
        pulocationid AS location_id, tpep_pickup_datetime AS pickup,
        pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) + INTERVAL 15 MINUTES AS after_break
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
)
SELECT location_id, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS pickups
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY location_id ORDER BY pickup) AS spell FROM marked)
GROUP BY location_id, spell
