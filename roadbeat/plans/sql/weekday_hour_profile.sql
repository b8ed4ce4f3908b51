SELECT city, type, weekday, hour, alerts, days, alerts / days AS mean_alerts,
    row_number() OVER (PARTITION BY city, type, weekday ORDER BY alerts DESC, hour) = 1 AS is_peak
FROM (SELECT city, type, weekday, hour, count(*) AS alerts FROM dated_alerts GROUP BY ALL)
JOIN (SELECT city, weekday, count(DISTINCT date) AS days FROM dated_alerts GROUP BY ALL) USING (city, weekday)
