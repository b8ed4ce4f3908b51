SELECT city, type, hour_start,
    row_number() OVER (PARTITION BY city, type, hour_start ORDER BY alerts DESC, cell_y, cell_x)::INTEGER AS position,
    cell_y, cell_x, alerts
FROM (
    SELECT city, type, seen_at // 3600 * 3600 AS hour_start, floor(256 * lat)::INTEGER AS cell_y,
        floor(256 * lng)::INTEGER AS cell_x, count(DISTINCT (lat, lng)) AS alerts
    FROM usable_observations
    GROUP BY ALL
)
QUALIFY position <= 3
