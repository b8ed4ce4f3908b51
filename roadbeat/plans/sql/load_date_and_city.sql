SELECT date, city, type, label AS subtype, count(*) AS count FROM dated_alerts GROUP BY ALL
