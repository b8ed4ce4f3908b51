WITH RECURSIVE dense AS (
    SELECT city, type, cell_y, cell_x, count(*) AS alerts
    FROM dated_alerts
    WHERE on_earth
    GROUP BY city, type, cell_y, cell_x
    QUALIFY alerts >= 3 AND alerts >= 2 * avg(count(*)) OVER (PARTITION BY city, type)
), reached AS (
    SELECT city, type, cell_y, cell_x, {y: cell_y, x: cell_x} AS start FROM dense
    UNION
    SELECT d.city, d.type, d.cell_y, d.cell_x, start
    FROM reached r JOIN dense d USING (city, type)
    WHERE abs(d.cell_y - r.cell_y) <= 1 AND abs(d.cell_x - r.cell_x) <= 1
)
SELECT dense.*, least_cell.y AS region_y, least_cell.x AS region_x, count(*) OVER same AS region_cells,
    (sum(alerts) OVER same)::BIGINT AS region_alerts
FROM dense
JOIN (SELECT city, type, cell_y, cell_x, min(start) AS least_cell FROM reached GROUP BY ALL)
    USING (city, type, cell_y, cell_x)
WINDOW same AS (PARTITION BY city, type, least_cell)
