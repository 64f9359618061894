WITH delivered AS ($delivered_gps_trips),
checked AS (
    SELECT
        file_name, line_no, fields,
        to_json(struct_pack(UNPACK(COLUMNS(* EXCLUDE (file_name, line_no, fields))))) AS typed
    FROM delivered
),
unreadable AS (
    SELECT *, [name FOR name, i IN json_keys(typed) IF fields[i] <> '' AND (typed ->> name) IS NULL] AS names
    FROM checked
)
SELECT
    file_name, line_no,
    CASE WHEN len(fields) = 19 THEN 'bad_value' ELSE 'field_count' END AS reason,
    CASE WHEN len(fields) = 19 THEN names[1] END AS bad_column,
    CAST(len(fields) AS INTEGER) AS field_count,
    array_to_string(fields, ',') AS line_text
FROM unreadable
WHERE len(fields) <> 19 OR len(names) > 0
