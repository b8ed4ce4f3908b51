SELECT city, lat, lng, time_stamp, count(metres) AS jams, min(metres) AS nearest_m, min(delay) AS first_delay_s
FROM dated_alerts
LEFT JOIN (SELECT * FROM close_alert_pairs WHERE next_type = 'JAM') USING (city, type, lat, lng, time_stamp)
WHERE type = 'ACCIDENT' AND on_earth
GROUP BY ALL
