SELECT CAST(row_number() OVER (ORDER BY total_trips DESC, pickup_zone, dropoff_zone) AS INTEGER) AS place, *
FROM ($zone_pair_flows)
QUALIFY place <= 4
