SELECT *, recent * sum(earlier) OVER whole / ((earlier + 1) * sum(recent) OVER whole) AS lift
FROM (
    SELECT city, cell_y, cell_x, count(*) FILTER (date < '2024-03-04') AS earlier,
        count(*) FILTER (date >= '2024-03-04') AS recent
    FROM dated_alerts
    WHERE on_earth
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY city)
QUALIFY recent >= 3 AND lift >= 3
