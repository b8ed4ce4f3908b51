SELECT date, type, city, count(*) AS count FROM dated_alerts GROUP BY ALL
