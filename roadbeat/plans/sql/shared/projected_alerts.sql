-- The stored alerts that a web map can show, with their position as shares of its width and height.
SELECT *, (lng + 180) / 360 AS u, (1 - asinh(tan(radians(lat))) / pi()) / 2 AS v
FROM stored_alerts
WHERE type IS NOT NULL AND abs(lat) <= 85 AND abs(lng) <= 180
