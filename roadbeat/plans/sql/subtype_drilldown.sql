SELECT date, city, type, sum(count)::BIGINT AS total, list({subtype: label, count: count} ORDER BY label) AS subtypes
FROM (SELECT date, city, type, label, count(*) AS count FROM dated_alerts GROUP BY ALL)
GROUP BY ALL
