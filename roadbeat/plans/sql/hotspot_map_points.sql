SELECT city, type, weekday, time_of_day,
    row_number() OVER (PARTITION BY city, type, weekday, time_of_day ORDER BY date, hour, lat, lng) AS position,
    lat, lng, centre_lat, centre_lng
FROM (SELECT DISTINCT city, type, weekday, date, hour, lat::FLOAT AS lat, lng::FLOAT AS lng FROM dated_alerts)
JOIN time_choices USING (hour)
JOIN cities USING (city)
