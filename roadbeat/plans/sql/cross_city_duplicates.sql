SELECT type, lat, lng, a.city AS city_a, b.city AS city_b, min(abs(a.seen_at - b.seen_at)) AS closest_s
FROM usable_observations a JOIN usable_observations b USING (type, lat, lng)
WHERE a.city < b.city AND abs(a.seen_at - b.seen_at) < 300
GROUP BY ALL
