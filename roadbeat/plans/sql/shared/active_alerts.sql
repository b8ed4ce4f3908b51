-- The alerts on the live map at 2024-03-18 23:00 UTC.
SELECT * EXCLUDE (seen_at), coalesce(nullif(subtype, ''), type) AS label
FROM live_key_seconds
WHERE seen_at > 1710802800 - 300 AND seen_at <= 1710802800
QUALIFY row_number() OVER (PARTITION BY city, type, subtype, lat, lng ORDER BY seen_at DESC) = 1
