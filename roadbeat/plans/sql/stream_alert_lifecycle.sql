WITH gaps AS (
    SELECT *, seen_at - lag(seen_at) OVER in_time AS gap_before, lead(seen_at) OVER in_time - seen_at AS gap_after
    FROM live_key_seconds
    WHERE seen_at <= 1710802800
    WINDOW in_time AS (PARTITION BY city, type, subtype, lat, lng ORDER BY seen_at)
)
SELECT city, type, subtype, lat, lng, 'appeared' AS event, seen_at AS event_at
FROM gaps
WHERE coalesce(gap_before, 300) >= 300
UNION ALL
SELECT city, type, subtype, lat, lng, 'expired', seen_at + 300
FROM gaps
WHERE coalesce(gap_after, 300) >= 300 AND seen_at + 300 <= 1710802800
