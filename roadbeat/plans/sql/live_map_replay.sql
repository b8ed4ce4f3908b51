SELECT city, as_of, count(*) AS live_alerts, sum(impact)::BIGINT AS total_impact
FROM (
    SELECT city, as_of, arg_max(coalesce(numofthumbsup::BIGINT + 10, 0), seen_at) AS impact
    FROM (SELECT *, unnest(range((seen_at + 59) // 60 * 60, seen_at + 300, 60)) AS as_of FROM live_key_seconds)
    GROUP BY city, as_of, type, subtype, lat, lng
)
GROUP BY ALL
