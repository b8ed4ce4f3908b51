WITH asked AS (
    SELECT route, coalesce(date_arg, '2024-02-12') AS date_text, coalesce(city_arg, 'port_averlin') AS city,
        upper(coalesce(type_arg, 'accident')) AS type, coalesce(weekday_arg, 'Sunday') AS weekday,
        coalesce(time_arg, 'all day') AS time_of_day
    FROM page_requests
), rankings AS (
    SELECT 'date_and_type' AS route, date::VARCHAR AS date_text, city, type, count(*) AS count
    FROM dated_alerts
    GROUP BY ALL
), drilldowns AS (
    SELECT 'date_and_city' AS route, date::VARCHAR AS date_text, city, type, label AS subtype, count(*) AS count
    FROM dated_alerts
    GROUP BY ALL
), maps AS (
    SELECT DISTINCT 'hotspots' AS route, date::VARCHAR AS date_text, city, type, weekday, time_of_day, hour,
        lat::FLOAT AS lat, lng::FLOAT AS lng
    FROM dated_alerts JOIN time_choices USING (hour) JOIN cities USING (city)
)
SELECT route, date_text, city, type, weekday, time_of_day, position, subtype, count, hour, lat, lng
FROM (
    SELECT *, row_number() OVER (PARTITION BY date_text, type ORDER BY count DESC, city) AS position
    FROM rankings SEMI JOIN asked USING (route, date_text, type)
    UNION ALL BY NAME
    SELECT *, row_number() OVER (PARTITION BY date_text, city ORDER BY type, subtype) AS position
    FROM drilldowns SEMI JOIN asked USING (route, date_text, city)
    UNION ALL BY NAME
    SELECT *,
        row_number() OVER (PARTITION BY city, type, weekday, time_of_day ORDER BY date_text, hour, lat, lng) AS position
    FROM maps SEMI JOIN asked USING (route, city, type, weekday, time_of_day)
)
