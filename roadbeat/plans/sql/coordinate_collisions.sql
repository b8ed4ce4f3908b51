SELECT city, type, lat::FLOAT AS lat, lng::FLOAT AS lng, count(*) AS alerts,
    count(DISTINCT (date, hour)) AS served_points, alerts - served_points AS merged_away
FROM dated_alerts
WHERE on_earth
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2
