WITH asked AS (
    SELECT request_id, coalesce(city_arg, 'port_averlin') AS city, coalesce(date_arg, '2024-02-12') AS date_text
    FROM page_requests
    WHERE route = 'date_and_city'
), types AS (
    SELECT city, date::VARCHAR AS date_text, type, sum(n)::BIGINT AS count,
        list({subtype: label, count: n} ORDER BY label) AS subtypes
    FROM (SELECT city, date, type, label, count(*) AS n FROM dated_alerts GROUP BY ALL)
    GROUP BY ALL
)
SELECT request_id, city, date_text, coalesce(sum(count), 0)::BIGINT AS total,
    coalesce(list({type: type, count: count, subtypes: subtypes} ORDER BY type) FILTER (count > 0), []) AS breakdown
FROM asked LEFT JOIN types USING (city, date_text)
GROUP BY ALL
