WITH marked AS (
    SELECT *, coalesce(seen_at - lag(seen_at) OVER in_time, 300) >= 300
        OR numofthumbsup IS DISTINCT FROM lag(numofthumbsup) OVER in_time AS is_new
    FROM live_key_seconds
    WINDOW in_time AS (PARTITION BY city, type, subtype, lat, lng ORDER BY seen_at)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY city, type, subtype, lat, lng ORDER BY seen_at) AS version
    FROM marked
)
SELECT city, type, subtype, lat, lng, min(seen_at) AS valid_from,
    least(max(seen_at) + 300, lead(min(seen_at)) OVER versions) AS valid_to, numofthumbsup
FROM numbered
GROUP BY city, type, subtype, lat, lng, version, numofthumbsup
WINDOW versions AS (PARTITION BY city, type, subtype, lat, lng ORDER BY version)
