WITH asked AS (
    SELECT request_id, city_arg, epoch_us(requested_at) // 1000000 AS as_of
    FROM page_requests
    WHERE route IN ('api', 'api_geojson')
), shown AS (
    SELECT city_arg, as_of, arg_max(coalesce(numofthumbsup, 0), seen_at) AS votes
    FROM (SELECT DISTINCT city_arg, as_of FROM asked)
    JOIN live_key_seconds ON city = city_arg AND seen_at > as_of - 300 AND seen_at <= as_of
    GROUP BY city_arg, as_of, type, subtype, lat, lng
)
SELECT request_id, as_of, count(votes) AS live_alerts, coalesce(sum(votes), 0)::BIGINT AS total_votes
FROM asked LEFT JOIN shown USING (city_arg, as_of)
GROUP BY ALL
