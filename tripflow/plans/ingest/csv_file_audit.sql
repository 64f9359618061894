WITH lines AS (
    SELECT *, arg_min(line_text, line_no) OVER (PARTITION BY source_table, file_name) AS first_line
    FROM ($field_readings)
    WHERE source_table <> 'zones_csv'
),
shaped AS (
    SELECT
        source_table, file_name,
        CASE lower(first_line)
            WHEN (SELECT string_agg(column_name, ',') FROM (DESCRIBE trips)) THEN 'trips'
            WHEN (SELECT string_agg(column_name, ',') || ',cbd_congestion_fee' FROM (DESCRIBE trips))
                THEN 'trips_extended'
            WHEN (SELECT string_agg(column_name, ',') FROM (DESCRIBE trips_gps)) THEN 'trips_gps'
            ELSE 'unknown'
        END AS layout,
        CASE
            WHEN line_text = first_line THEN 'header'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN len(fields) < len(string_split(first_line, ',')) THEN 'short'
            WHEN len(fields) > len(string_split(first_line, ',')) THEN 'long'
            ELSE 'regular'
        END AS shape
    FROM lines
)
SELECT
    source_table, file_name, layout, count(*) AS total_lines,
    count(*) FILTER (shape = 'header') AS header_lines,
    count(*) FILTER (shape = 'blank') AS blank_lines,
    count(*) FILTER (shape = 'short') AS short_lines,
    count(*) FILTER (shape = 'long') AS long_lines,
    count(*) FILTER (shape = 'regular') AS regular_lines
FROM shaped
GROUP BY ALL
