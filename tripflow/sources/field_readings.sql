-- Every delivered line with its fields, and each field read as a number, an integer, money and a time.
SELECT
    *,
    trim(line_text, ' ') <> '' AND lower(fields[1]) NOT IN ('vendorid', 'locationid') AS is_data,
    [CASE WHEN isfinite(TRY_CAST(n AS DOUBLE)) THEN TRY_CAST(n AS DOUBLE) END FOR n IN numerals] AS numbers,
    [CASE WHEN TRY_CAST(n AS DECIMAL(38, 18)) % 1 = 0 THEN TRY_CAST(n AS BIGINT) END FOR n IN numerals] AS integers,
    [TRY_CAST(round(TRY_CAST(n AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) FOR n IN numerals] AS amounts,
    [
        CASE WHEN regexp_full_match(f, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *')
            AND trim(f) NOT LIKE '0000%' THEN TRY_CAST(trim(f) AS TIMESTAMP) END
        FOR f IN fields
    ] AS times
FROM (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN trim(f) END
            FOR f IN fields
        ] AS numerals
    FROM (
        SELECT 'trips_csv' AS source_table, *, string_split(line_text, ',') AS fields FROM trips_csv
        UNION ALL
        SELECT 'trips_gps_csv', *, string_split(line_text, ',') FROM trips_gps_csv
        UNION ALL
        SELECT 'zones_csv', *, [
            CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] FROM zones_csv
    )
)
