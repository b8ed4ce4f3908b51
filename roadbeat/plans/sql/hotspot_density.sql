SELECT city, type, weekday, ['night', 'morning', 'afternoon', 'evening'][hour // 6 + 1] AS day_part,
    floor(256 * lat::FLOAT)::INTEGER AS cell_y, floor(256 * lng::FLOAT)::INTEGER AS cell_x,
    count(DISTINCT (date, hour, lat::FLOAT, lng::FLOAT)) AS points
FROM dated_alerts
WHERE on_earth
GROUP BY 1, 2, 3, 4, 5, 6
