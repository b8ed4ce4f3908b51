SELECT a.city, a.lat, a.lng, min(j.seen_at) AS first_match, max(j.seen_at) AS last_match
FROM (SELECT *, seen_at // 300 + unnest([0, 1]) AS slot FROM usable_observations WHERE type = 'ACCIDENT') a
JOIN usable_observations j ON j.type = 'JAM' AND j.city = a.city AND j.seen_at // 300 = a.slot
WHERE j.seen_at - a.seen_at BETWEEN 0 AND 299
    AND 500 >= 2 * 6371000 * asin(sqrt(least(1, sin(radians(j.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(j.lat)) * sin(radians(j.lng - a.lng) / 2) ** 2)))
GROUP BY ALL
