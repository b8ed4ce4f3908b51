WITH pixels AS (
    SELECT city, type, floor(2097152 * u)::INTEGER AS x, floor(2097152 * v)::INTEGER AS y, unnest(range(25)) AS step
    FROM projected_alerts
), nodes AS (
    SELECT city, type, (16 * (x // 16 + step % 5 - 2))::INTEGER AS pixel_x,
        (16 * (y // 16 + step // 5 - 2))::INTEGER AS pixel_y, (pixel_x - x) ** 2 + (pixel_y - y) ** 2 AS squared
    FROM pixels
)
SELECT city, type, pixel_x, pixel_y, count(*) AS alerts, sum(625 - squared) / 625 AS heat
FROM nodes
WHERE squared < 625
GROUP BY ALL
