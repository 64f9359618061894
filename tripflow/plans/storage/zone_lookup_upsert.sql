WITH edition AS (
    SELECT locationid, borough, zone_name, service_zone
    FROM ($delivered_zones)
    WHERE locationid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'inserted' AS outcome FROM edition ANTI JOIN zones USING (locationid)
UNION ALL
SELECT *, 'retained' FROM zones ANTI JOIN edition USING (locationid)
UNION ALL
SELECT *, 'unchanged' FROM (FROM edition INTERSECT FROM zones)
UNION ALL
SELECT *, 'updated' FROM (FROM edition EXCEPT FROM zones) SEMI JOIN zones USING (locationid)
