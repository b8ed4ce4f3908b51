WITH loads AS (
    SELECT p.city, instant, count(DISTINCT (type, subtype, lat, lng)) AS active
    FROM (SELECT DISTINCT city, seen_at AS instant, seen_at // 300 - unnest([0, 1]) AS slot FROM live_key_seconds) p
    JOIN live_key_seconds s ON p.city = s.city AND slot = seen_at // 300
    WHERE seen_at > instant - 300 AND seen_at <= instant
    GROUP BY ALL
)
SELECT city, make_timestamp((instant + utc_offset_s) * 1000000)::DATE AS date, active AS peak_alerts, instant AS peak_at
FROM loads JOIN cities USING (city)
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY active DESC, instant) = 1
