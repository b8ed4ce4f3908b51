SELECT city, date, hour, lower(strftime(make_timestamp(hour * 3600000000), '%-I%p')) AS hour_label,
    count(*) FILTER (type = 'ACCIDENT') AS accident,
    count(*) FILTER (type = 'POLICE') AS police,
    count(*) FILTER (type = 'ROAD_CLOSED') AS road_closed,
    count(*) FILTER (type = 'HAZARD') AS hazard,
    count(*) FILTER (type = 'JAM') AS jam,
    count(*) FILTER (type NOT IN ('ACCIDENT', 'POLICE', 'ROAD_CLOSED', 'HAZARD', 'JAM')) AS other
FROM (SELECT city, date, unnest(range(24))::INTEGER AS hour FROM (SELECT DISTINCT city, date FROM dated_alerts))
LEFT JOIN dated_alerts USING (city, date, hour)
GROUP BY city, date, hour
