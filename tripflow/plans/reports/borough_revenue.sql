SELECT
    borough, sum(fare_amount) AS fare, sum(tip_amount) AS tips, sum(tolls_amount) AS tolls,
    sum(extra) AS extras, sum(mta_tax) AS mta_tax, sum(congestion_surcharge) AS congestion,
    sum(airport_fee) AS airport_fee, sum(total_amount) AS total_revenue
FROM trips JOIN zones ON locationid = pulocationid
GROUP BY borough
