WITH asked AS (
    SELECT request_id, upper(coalesce(type_arg, 'accident')) AS type, coalesce(date_arg, '2024-02-12') AS date_text
    FROM page_requests
    WHERE route = 'date_and_type'
), counts AS (
    SELECT type, date::VARCHAR AS date_text, city, count(*) AS count FROM dated_alerts GROUP BY ALL
)
SELECT request_id, type, date_text, coalesce(sum(count), 0)::BIGINT AS total,
    coalesce(list({city: city, count: count} ORDER BY count DESC, city) FILTER (city IS NOT NULL), []) AS ranking
FROM asked LEFT JOIN counts USING (type, date_text)
GROUP BY ALL
