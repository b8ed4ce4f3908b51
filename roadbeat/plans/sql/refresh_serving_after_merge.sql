WITH merged AS (
    SELECT city, type, subtype, time_stamp, lat::FLOAT AS point_lat, lng::FLOAT AS point_lng,
        make_timestamp(time_stamp * 1000000)::DATE AS date, hour(make_timestamp(time_stamp * 1000000))::INTEGER AS hour
    FROM (
        SELECT *, false AS is_new FROM stored_alerts
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM first_archived_sightings
    )
    WHERE type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, type, lat, lng ORDER BY time_stamp, is_new) = 1
)
SELECT 'hotspots' AS table_name, date, city, type, subtype, dayname(date) AS weekday, hour,
    point_lat AS lat, point_lng AS lng
FROM merged
QUALIFY row_number() OVER (
    PARTITION BY city, type, date, hour, point_lat, point_lng ORDER BY time_stamp DESC, subtype DESC NULLS LAST
) = 1
UNION ALL BY NAME
SELECT 'date_and_type' AS table_name, date, city, type, count(*) AS count FROM merged GROUP BY ALL
UNION ALL BY NAME
SELECT 'date_and_city' AS table_name, date, city, type, coalesce(nullif(subtype, ''), type) AS subtype,
    count(*) AS count
FROM merged
GROUP BY ALL
