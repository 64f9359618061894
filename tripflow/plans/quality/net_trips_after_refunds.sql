WITH numbered AS (
    SELECT
        vendorid, total_amount,
        row_number() OVER (
            PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount
        ) AS copy_no,
        tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
    FROM (SELECT DISTINCT * FROM trips)
    WHERE total_amount <> 0
),
paired AS (
    SELECT
        vendorid, total_amount,
        count(*) OVER (
            PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                abs(total_amount), copy_no
        ) = 2 AS cancelled
    FROM numbered
)
SELECT
    vendorid AS vendor_id,
    count(*) FILTER (cancelled AND total_amount > 0) AS cancelled_pairs,
    count(*) FILTER (NOT cancelled AND total_amount < 0) AS open_refunds,
    count(*) FILTER (NOT cancelled AND total_amount > 0) AS net_trips,
    coalesce(sum(total_amount) FILTER (NOT cancelled AND total_amount > 0), 0) AS net_revenue
FROM paired
GROUP BY ALL
