WITH windows AS (
    SELECT city, type, seen_at // 900 * 900 AS window_start, count(DISTINCT (lat, lng)) AS alerts
    FROM usable_observations
    GROUP BY ALL
)
SELECT city, type, w.window_start, w.alerts, avg(earlier.alerts) AS baseline
FROM windows w JOIN windows earlier USING (city, type)
WHERE w.window_start - earlier.window_start BETWEEN 900 AND 3600
GROUP BY city, type, w.window_start, w.alerts
HAVING w.alerts >= 5 AND w.alerts >= 2 * baseline
