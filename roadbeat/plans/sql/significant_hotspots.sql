WITH placed AS (SELECT * FROM dated_alerts WHERE on_earth), area AS (
    SELECT city, type, cell_y, cell_x, count(time_stamp) AS alerts
    FROM (SELECT DISTINCT city, cell_y, cell_x FROM placed)
    JOIN (SELECT DISTINCT city, type FROM placed) USING (city)
    LEFT JOIN placed USING (city, type, cell_y, cell_x)
    GROUP BY ALL
), layers AS (
    SELECT city, type, count(*) AS n, avg(alerts) AS m, stddev_pop(alerts) AS s FROM area GROUP BY ALL
), blocks AS (
    SELECT city, type, cell_y + step // 3 - 1 AS y, cell_x + step % 3 - 1 AS x,
        count(*) AS w, sum(alerts)::BIGINT AS block_alerts
    FROM (SELECT *, unnest(range(9)) AS step FROM area)
    GROUP BY ALL
)
SELECT a.*, block_alerts, (block_alerts - w * m) / (s * sqrt(w * (n - w) / (n - 1))) AS z
FROM area a
JOIN blocks b ON a.city = b.city AND a.type = b.type AND cell_y = y AND cell_x = x
JOIN layers l ON a.city = l.city AND a.type = l.type
WHERE s > 0 AND w < n AND z > 2.58
