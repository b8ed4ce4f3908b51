SELECT city, type, subtype, lat, lng, numofthumbsup, seen_at AS last_seen, seen_at + 300 AS expires_at,
    seen_at + 300 > 1710802800 AS is_live
FROM live_key_seconds
WHERE seen_at <= 1710802800
QUALIFY row_number() OVER (PARTITION BY city, type, subtype, lat, lng ORDER BY seen_at DESC) = 1
