WITH days AS (
    SELECT *, date - row_number() OVER (PARTITION BY city, type, lat, lng ORDER BY date)::INTEGER AS streak
    FROM (SELECT DISTINCT city, type, lat, lng, date FROM local_observations)
)
SELECT city, type, lat, lng, count(*) AS dates, min(date) AS first_date, max(date) AS last_date,
    max(length) AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY city, type, lat, lng, streak) AS length FROM days)
GROUP BY ALL
HAVING count(*) >= 3
