WITH gaps AS (
    SELECT
        vendorid AS vendor_id, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
        total_amount - coalesce(list_sum([
            fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, congestion_surcharge, airport_fee
        ]), 0) AS gap
    FROM trips
    WHERE total_amount IS NOT NULL
)
SELECT
    vendor_id, pickup_month, count(*) AS total_trips, count(*) FILTER (gap > 0) AS over_trips,
    count(*) FILTER (gap < 0) AS under_trips, sum(gap) AS net_gap, sum(abs(gap)) AS absolute_gap
FROM gaps
GROUP BY ALL
