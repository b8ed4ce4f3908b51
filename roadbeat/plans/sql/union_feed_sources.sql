SELECT city, seen_at, type, lat, lng, count(*) AS copies, list_sort(list(DISTINCT source)) AS sources
FROM (
    SELECT source, topic AS city, seen_at, type, lat, lng FROM decoded_alerts
    UNION ALL
    SELECT 'archive', city, seen_at, type, lat, lng FROM archived_elements
)
WHERE seen_at IS NOT NULL AND type IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
GROUP BY ALL
