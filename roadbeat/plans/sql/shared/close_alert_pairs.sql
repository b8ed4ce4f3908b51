-- Pairs of a city's stored alerts that lie within 500 m, the second 0 to 1800 seconds after the first.
SELECT * FROM (
    SELECT a.city, a.type, a.lat, a.lng, a.time_stamp,
        b.type AS next_type, b.lat AS next_lat, b.lng AS next_lng, b.time_stamp - a.time_stamp AS delay,
        2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2))) AS metres
    FROM (SELECT *, time_stamp // 1800 + unnest([0, 1]) AS half_hour FROM dated_alerts WHERE on_earth) a
    JOIN dated_alerts b ON a.city = b.city AND a.half_hour = b.time_stamp // 1800 AND b.on_earth
)
WHERE delay BETWEEN 0 AND 1800 AND metres <= 500
