WITH judged AS (
    SELECT city, archive_hour, EXISTS (
        FROM compacted_snapshots kept
        WHERE kept.city = hourly.city AND kept.time_stamp IS NOT DISTINCT FROM hourly.time_stamp
            AND kept.alerts IS NOT DISTINCT FROM hourly.alerts
    ) AS covered
    FROM archived_snapshots hourly
)
SELECT city, archive_hour, count(*) AS snapshots, count(*) FILTER (NOT covered) AS uncovered,
    1710802800000 - (epoch_ms(archive_hour) + 3600000) > 129599999 AS expired, expired AND uncovered = 0 AS removable
FROM judged
GROUP BY city, archive_hour
