SELECT 'subtype' AS level, date, city, type, label AS subtype, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY date, city, type) AS share
FROM dated_alerts GROUP BY date, city, type, label
UNION ALL
SELECT 'type', date, city, type, NULL, count(*), count(*) / sum(count(*)) OVER (PARTITION BY date, city)
FROM dated_alerts GROUP BY date, city, type
UNION ALL
SELECT 'city', date, city, NULL, NULL, count(*), count(*) / sum(count(*)) OVER (PARTITION BY date)
FROM dated_alerts GROUP BY date, city
UNION ALL
SELECT 'date', date, NULL, NULL, NULL, count(*), count(*) / sum(count(*)) OVER ()
FROM dated_alerts GROUP BY date
UNION ALL
SELECT 'all', NULL, NULL, NULL, NULL, count(*), NULL
FROM dated_alerts HAVING count(*) > 0
