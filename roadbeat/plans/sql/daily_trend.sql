WITH counts AS (SELECT city, type, date, count(*) AS count FROM dated_alerts GROUP BY ALL)
SELECT a.city, a.type, a.date, a.count,
    sum(b.count) FILTER (a.date - b.date < 7) / 7 AS week_mean,
    coalesce(max(b.count) FILTER (a.date - b.date = 7), 0) AS week_ago,
    (a.count - week_ago) / nullif(week_ago, 0) AS growth,
    sum(b.count)::BIGINT AS running_total
FROM counts a JOIN counts b ON a.city = b.city AND a.type = b.type AND b.date <= a.date
GROUP BY a.city, a.type, a.date, a.count
