SELECT city, type, count(*) AS episodes, avg(duration) AS mean_s,
    list(duration ORDER BY duration)[(count(*) + 1) // 2] AS p50_s,
    list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_s, max(duration) AS max_s
FROM (SELECT city, type, last_seen - first_seen AS duration FROM sighting_runs)
GROUP BY city, type
