SELECT
    file_name, count(*) FILTER (well_formed) AS stored_rows, count(*) FILTER (NOT well_formed) AS rejected_rows,
    sum(total_amount) FILTER (well_formed) AS total_revenue
FROM ($delivered_trips)
GROUP BY ALL
