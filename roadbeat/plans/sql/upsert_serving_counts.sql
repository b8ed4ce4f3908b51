SELECT date, type, city, count(*) AS count, load_no
FROM (
    SELECT date, type, city, 1 AS load_no FROM dated_alerts
    UNION ALL
    SELECT min(date), type, city, 2 FROM local_observations GROUP BY city, type, lat, lng
)
GROUP BY date, type, city, load_no
QUALIFY load_no = max(load_no) OVER (PARTITION BY date, type, city)
