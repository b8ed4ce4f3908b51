WITH RECURSIVE accidents AS (
    SELECT city, cell_y, {lat: lat, lng: lng} AS point FROM dated_alerts WHERE type = 'ACCIDENT' AND on_earth
), neighbours AS MATERIALIZED (
    SELECT a.city, a.point, b.point AS other
    FROM (SELECT city, point, cell_y + unnest([-1, 0, 1]) AS cell_y FROM accidents) a
    JOIN accidents b USING (city, cell_y)
    WHERE 100 >= 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.point.lat - a.point.lat) / 2) ** 2
        + cos(radians(a.point.lat)) * cos(radians(b.point.lat)) * sin(radians(b.point.lng - a.point.lng) / 2) ** 2)))
), cores AS MATERIALIZED (
    SELECT city, point FROM neighbours GROUP BY ALL HAVING count(*) >= 4
), reached AS (
    SELECT city, point, point AS start FROM cores
    UNION
    SELECT city, other, start FROM reached JOIN cores USING (city, point) JOIN neighbours USING (city, point)
)
SELECT city, point.lat AS lat, point.lng AS lng,
    CASE WHEN is_core THEN 'core' WHEN spot IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
    spot.lat AS spot_lat, spot.lng AS spot_lng
FROM accidents
LEFT JOIN (SELECT *, true AS is_core FROM cores) USING (city, point)
LEFT JOIN (SELECT city, point, min(start) AS spot FROM reached GROUP BY ALL) USING (city, point)
