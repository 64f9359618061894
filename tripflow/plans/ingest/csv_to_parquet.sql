WITH counts AS (
    SELECT 'trips' AS dataset, count(*) AS row_count, count(COLUMNS(* EXCLUDE (file_name, line_no, well_formed)))
    FROM ($delivered_trips)
    UNION ALL BY NAME
    SELECT 'trips_gps' AS dataset, count(*) AS row_count, count(COLUMNS(* EXCLUDE (file_name, line_no, fields)))
    FROM ($delivered_gps_trips)
    UNION ALL BY NAME
    SELECT 'zones' AS dataset, count(*) AS row_count, count(COLUMNS(* EXCLUDE (file_name, line_no)))
    FROM ($delivered_zones)
)
SELECT dataset, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset, row_count)) INTO NAME column_name VALUE filled)
