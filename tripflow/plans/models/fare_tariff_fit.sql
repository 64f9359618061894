-- The price per minute is the slope between the parts of fare and duration that distance does not explain.
WITH used AS (
    SELECT
        vendorid AS vendor_id, trip_distance AS miles, $trip_seconds / 60 AS minutes,
        CAST(fare_amount AS DOUBLE) AS fare
    FROM trips
    WHERE ratecodeid = 1 AND miles > 0 AND miles <= 100 AND minutes BETWEEN 1 AND 180 AND fare > 0 AND fare <= 500
),
beyond_distance AS (
    SELECT *, minutes - miles * regr_slope(minutes, miles) OVER (PARTITION BY vendor_id) AS delay FROM used
),
timed AS (
    SELECT
        *,
        CASE WHEN var_pop(delay) FILTER (isfinite(delay)) OVER vendor > 1e-12 * var_pop(minutes) OVER vendor
            THEN regr_slope(fare, delay) FILTER (isfinite(delay)) OVER vendor END AS per_minute
    FROM beyond_distance
    WINDOW vendor AS (PARTITION BY vendor_id)
),
priced AS (
    SELECT *, regr_slope(fare - per_minute * minutes, miles) OVER (PARTITION BY vendor_id) AS per_mile FROM timed
)
SELECT
    vendor_id, count(*) AS total_trips, avg(remainder) AS base_fare,
    any_value(per_mile) AS per_mile, any_value(per_minute) AS per_minute, stddev_pop(remainder) AS rmse
FROM (SELECT *, fare - per_mile * miles - per_minute * minutes AS remainder FROM priced)
GROUP BY vendor_id
HAVING count(*) >= 30
