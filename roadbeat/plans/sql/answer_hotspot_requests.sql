WITH asked AS (
    SELECT request_id, coalesce(city_arg, 'port_averlin') AS city, upper(coalesce(type_arg, 'accident')) AS type,
        coalesce(weekday_arg, 'Sunday') AS weekday, coalesce(time_arg, 'all day') AS time_of_day
    FROM page_requests
    WHERE route = 'hotspots'
), maps AS (
    SELECT city, type, weekday, time_of_day, count(DISTINCT (date, hour, lat::FLOAT, lng::FLOAT)) AS found
    FROM dated_alerts JOIN time_choices USING (hour)
    GROUP BY ALL
)
SELECT request_id,
    CASE WHEN centre_lat IS NULL THEN 'unknown_city' WHEN is_choice THEN 'ok' ELSE 'bad_time' END AS status,
    CASE WHEN status = 'ok' THEN coalesce(found, 0) END AS points, centre_lat, centre_lng
FROM asked
LEFT JOIN cities USING (city)
LEFT JOIN (SELECT DISTINCT time_of_day, true AS is_choice FROM time_choices) USING (time_of_day)
LEFT JOIN maps USING (city, type, weekday, time_of_day)
