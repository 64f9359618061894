WITH lines AS (
    SELECT * FROM ($field_readings) WHERE source_table <> 'zones_csv'
), headers AS (
    SELECT *, string_split(lower(header), ',') AS names
    FROM (SELECT source_table, file_name, min_by(line_text, line_no) AS header FROM lines GROUP BY ALL)
    WHERE list_contains(names, 'vendorid') AND NOT list_contains(names, '') AND list_unique(names) = len(names)
), records AS (
    SELECT * FROM lines JOIN headers USING (source_table, file_name)
    WHERE len(fields) = len(names) AND line_text <> header
), readings AS (
    SELECT
        column_name, count(*) AS filled, count(number) AS numbers, count(time) AS times,
        count_if(regexp_full_match(field, ' *[+-]?\d+ *') AND TRY_CAST(field AS BIGINT) IS NOT NULL) AS integers,
        min(number) AS least, max(number) AS most, min(time) AS earliest, max(time) AS latest
    FROM (
        SELECT unnest(names) AS column_name, unnest(fields) AS field, unnest(numbers) AS number, unnest(times) AS time
        FROM records
    )
    WHERE field <> ''
    GROUP BY ALL
)
SELECT
    column_name,
    CASE
        WHEN 10 * times >= 9 * filled THEN 'timestamp_ntz'
        WHEN 10 * numbers >= 9 * filled THEN if(integers = numbers, 'bigint', 'double')
        ELSE 'string'
    END AS inferred_type,
    row_count,
    row_count - CASE inferred_type WHEN 'string' THEN coalesce(filled, 0) WHEN 'timestamp_ntz' THEN times ELSE numbers END
        AS null_count,
    CASE WHEN inferred_type IN ('bigint', 'double') THEN least END AS min_number,
    CASE WHEN inferred_type IN ('bigint', 'double') THEN most END AS max_number,
    CASE WHEN inferred_type = 'timestamp_ntz' THEN earliest END AS min_time,
    CASE WHEN inferred_type = 'timestamp_ntz' THEN latest END AS max_time
FROM (SELECT DISTINCT unnest(names) AS column_name, (SELECT count(*) FROM records) AS row_count FROM headers)
LEFT JOIN readings USING (column_name)
