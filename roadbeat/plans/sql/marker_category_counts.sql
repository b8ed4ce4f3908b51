SELECT date, city, coalesce(category, 'none') AS category, count(*) AS alerts,
    coalesce(sum(numofthumbsup::BIGINT + 10), 0)::BIGINT AS total_impact
FROM dated_alerts JOIN marker_rules USING (type, label)
GROUP BY ALL
