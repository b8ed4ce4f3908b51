SELECT date, type, city, count(*) AS count
FROM (SELECT min(date) AS date, type, city FROM local_observations GROUP BY city, type, lat, lng)
GROUP BY ALL
