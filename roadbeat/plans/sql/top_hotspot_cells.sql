SELECT city, type, row_number() OVER (layer ORDER BY count(*) DESC, cell_y, cell_x)::INTEGER AS position,
    cell_y, cell_x, count(*) AS alerts, count(DISTINCT date) AS dates, count(*) / sum(count(*)) OVER layer AS share
FROM dated_alerts
WHERE on_earth
GROUP BY city, type, cell_y, cell_x
WINDOW layer AS (PARTITION BY city, type)
QUALIFY position <= 10
