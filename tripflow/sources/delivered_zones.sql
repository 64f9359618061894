-- The data lines of the delivered lookup as typed rows.
SELECT
    file_name, line_no, integers[1] AS locationid, nullif(fields[2], '') AS borough,
    nullif(fields[3], '') AS zone_name, nullif(fields[4], '') AS service_zone
FROM ($field_readings)
WHERE source_table = 'zones_csv' AND is_data
