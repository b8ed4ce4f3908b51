SELECT city, type, ring, count(*) AS alerts,
    sum(count(*)) OVER (layer ORDER BY ring) / sum(count(*)) OVER layer AS share_within
FROM (
    SELECT city, type, least(50, floor(2 * 6371 * asin(sqrt(least(1, sin(radians(lat - centre_lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(centre_lat)) * sin(radians(lng - centre_lng) / 2) ** 2)))))::INTEGER AS ring
    FROM dated_alerts JOIN cities USING (city)
    WHERE on_earth
)
GROUP BY city, type, ring
WINDOW layer AS (PARTITION BY city, type)
