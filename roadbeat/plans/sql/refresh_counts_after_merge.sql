WITH merged AS (
    SELECT min(date) AS date, type, city
    FROM (
        SELECT city, type, lat, lng, date FROM dated_alerts
        UNION ALL
        SELECT city, type, lat, lng, local_time::DATE FROM first_archived_sightings
    )
    GROUP BY city, type, lat, lng
), counted AS (
    SELECT date, type, city, count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count
    FROM (SELECT date, type, city, true AS is_old FROM dated_alerts UNION ALL SELECT *, false FROM merged)
    GROUP BY ALL
)
SELECT *, CASE WHEN old_count = 0 THEN 'insert' WHEN new_count = 0 THEN 'delete' ELSE 'update' END AS action
FROM counted
WHERE old_count <> new_count
