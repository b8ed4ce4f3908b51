SELECT * FROM (
    SELECT city, archive_hour, time_stamp, NULL::INTEGER AS position,
        CASE
            WHEN city NOT IN (SELECT city FROM cities) THEN 'unknown_city'
            WHEN (time_stamp BETWEEN 0 AND 4e9) IS NOT TRUE THEN 'bad_time'
            WHEN alerts IS NULL THEN 'no_alerts'
        END AS reason
    FROM archived_snapshots
    UNION ALL
    SELECT city, archive_hour, time_stamp, position,
        CASE
            WHEN alert IS NULL THEN 'null_alert'
            WHEN type IS NULL THEN 'no_type'
            WHEN (abs(lat) <= 90) IS NOT TRUE THEN 'bad_latitude'
            WHEN (abs(lng) <= 180) IS NOT TRUE THEN 'bad_longitude'
        END
    FROM archived_elements
    WHERE city IN (SELECT city FROM cities) AND seen_at IS NOT NULL
)
WHERE reason IS NOT NULL
