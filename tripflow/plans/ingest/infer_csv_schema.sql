WITH lines AS (
    SELECT *, arg_min(fields, line_no) OVER (PARTITION BY source_table, file_name) AS headings
    FROM ($field_readings)
    WHERE source_table <> 'zones_csv'
),
cells AS (
    SELECT
        source_table, file_name, fields <> headings AS is_record,
        generate_subscripts(fields, 1) AS field_no, unnest(headings) AS column_name,
        unnest(fields) AS field, unnest(numbers) AS number, unnest(times) AS moment
    FROM lines
    WHERE len(fields) = len(headings)
),
counted AS (
    SELECT
        source_table, file_name, field_no, column_name,
        count(*) FILTER (is_record AND field <> '') AS filled_values,
        count(TRY_CAST(field AS BIGINT)) FILTER (is_record AND regexp_full_match(field, ' *[+-]?\d+ *')) AS integers,
        count(number) FILTER (is_record) AS numbers,
        count(moment) FILTER (is_record) AS times
    FROM cells
    GROUP BY ALL
)
SELECT
    source_table, file_name, CAST(field_no AS INTEGER) AS field_no, column_name,
    CASE filled_values
        WHEN 0 THEN 'string' WHEN integers THEN 'integer' WHEN numbers THEN 'double' WHEN times THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    filled_values
FROM counted
