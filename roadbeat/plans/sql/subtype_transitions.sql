WITH steps AS (
    SELECT *, lag(to_subtype) OVER in_time AS from_subtype, seen_at - lag(seen_at) OVER in_time AS gap
    FROM (
        SELECT city, type, lat, lng, seen_at, max(coalesce(nullif(subtype, ''), type)) AS to_subtype
        FROM usable_observations
        GROUP BY ALL
    )
    WINDOW in_time AS (PARTITION BY city, type, lat, lng ORDER BY seen_at)
)
SELECT city, type, from_subtype, to_subtype, count(*) AS transitions, count(DISTINCT (lat, lng)) AS alerts,
    count(*) / sum(count(*)) OVER (PARTITION BY city, type, from_subtype) AS share
FROM steps
WHERE gap < 300 AND from_subtype <> to_subtype
GROUP BY city, type, from_subtype, to_subtype
