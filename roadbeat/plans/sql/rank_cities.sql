SELECT date, type, city, count(*) AS count,
    row_number() OVER (PARTITION BY date, type ORDER BY count(*) DESC, city)::INTEGER AS position
FROM dated_alerts
GROUP BY date, type, city
