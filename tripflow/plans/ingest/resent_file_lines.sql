WITH records AS (
    SELECT
        file_name,
        min(file_name) OVER (PARTITION BY line_text) AS first_file,
        count(*) OVER (PARTITION BY file_name) AS file_records
    FROM ($field_readings)
    WHERE source_table = 'trips_csv' AND is_data AND len(fields) >= 19
)
SELECT file_name, first_file, count(*) AS resent_lines, count(*) / any_value(file_records) AS share
FROM records
WHERE first_file < file_name
GROUP BY file_name, first_file
