WITH distances AS (
    SELECT a.city, type, lat, lng, c.city AS centre,
        2 * 6371000 * asin(sqrt(least(1, sin(radians(centre_lat - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(centre_lat)) * sin(radians(centre_lng - lng) / 2) ** 2))) AS metres
    FROM dated_alerts a, cities c
    WHERE on_earth
), nearest AS (
    SELECT city, type, lat, lng, first(centre ORDER BY metres, centre) AS nearest_city, min(metres) AS nearest_m,
        min(metres) FILTER (centre = city) AS own_m
    FROM distances
    GROUP BY ALL
)
SELECT city, type, lat, lng,
    CASE
        WHEN own_m IS NULL THEN 'unknown_city'
        WHEN own_m > 100000 THEN 'too_far'
        WHEN nearest_m < own_m THEN 'other_city_nearer'
    END AS reason,
    nearest_city, nearest_m, own_m
FROM nearest
WHERE reason IS NOT NULL
