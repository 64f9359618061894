SELECT
    vendorid AS vendor_id,
    CASE
        WHEN NOT located THEN 'no_position'
        WHEN NOT in_range THEN 'out_of_range'
        WHEN minutes IS NULL THEN 'no_time'
        WHEN minutes <= 0 OR minutes >= 1000 THEN 'bad_duration'
        WHEN km / minutes > 120 THEN 'too_fast'
        WHEN km > 50 THEN 'too_far'
        WHEN km = 0 THEN 'no_movement'
        WHEN minutes < 10 THEN 'too_brief'
        ELSE 'plausible'
    END AS verdict,
    count(*) AS total_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY vendorid) AS share
FROM ($gps_measures)
GROUP BY vendorid, verdict
