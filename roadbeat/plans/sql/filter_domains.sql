SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY day, value)::INTEGER AS position,
    count(*) AS alerts
FROM (
    SELECT unnest(['city', 'date', 'type', 'weekday']) AS dimension,
        unnest([city, date::VARCHAR, type, weekday]) AS value, unnest([0, 0, 0, dayofweek(date)]) AS day
    FROM dated_alerts
)
GROUP BY dimension, value, day
