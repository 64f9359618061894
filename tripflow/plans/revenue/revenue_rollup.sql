SELECT
    CASE grouping(borough, locationid) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'city' END AS grain,
    borough, locationid AS location_id, count(*) AS total_trips, coalesce(sum(fare_amount), 0) AS fare,
    coalesce(sum(tip_amount), 0) AS tips, coalesce(sum(total_amount), 0) AS total_revenue
FROM trips JOIN zones ON locationid = pulocationid
GROUP BY ROLLUP (borough, locationid)
HAVING count(*) > 0
