SELECT city, date,
    row_number() OVER (PARTITION BY city, date ORDER BY impact DESC, reached_at, type, lat, lng)::INTEGER AS position,
    type, lat, lng, impact, reached_at
FROM (
    SELECT city, date, type, lat, lng, max(numofthumbsup)::BIGINT + 10 AS impact,
        first(seen_at ORDER BY numofthumbsup DESC, seen_at) AS reached_at
    FROM local_observations
    WHERE numofthumbsup IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
