SELECT
    split_part(fields[2], ' ', 2)[1:2] AS hour_of_day,
    avg(numbers[6]) AS avg_longitude,
    avg(numbers[7]) AS avg_latitude
FROM ($field_readings)
WHERE source_table = 'trips_gps_csv' AND numbers[6] <> 0 AND numbers[7] <> 0
    AND regexp_matches(split_part(fields[2], ' ', 2), '^([01]\d|2[0-3]):')
GROUP BY ALL
