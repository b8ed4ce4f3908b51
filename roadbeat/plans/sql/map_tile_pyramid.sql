SELECT zoom, least(floor(2 ** zoom * u), 2 ** zoom - 1)::INTEGER AS tile_x, floor(2 ** zoom * v)::INTEGER AS tile_y,
    type, count(*) AS alerts, avg(lat) AS mean_lat, avg(lng) AS mean_lng
FROM (SELECT *, unnest(range(14))::INTEGER AS zoom FROM projected_alerts)
GROUP BY ALL
