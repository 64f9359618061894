WITH files AS (
    SELECT file_name, CAST(ntile(2) OVER (ORDER BY file_name) AS INTEGER) AS load_run
    FROM (SELECT DISTINCT file_name FROM trips_gps_csv)
)
SELECT file_name, load_run, count(line_no) AS stored_rows, sum(total_amount) AS total_revenue
FROM files LEFT JOIN (SELECT * FROM ($delivered_gps_trips) WHERE len(fields) = 19) USING (file_name)
GROUP BY ALL
