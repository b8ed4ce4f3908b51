SELECT * FROM (
    SELECT city, type, coalesce(subtype, '') AS subtype, lat::FLOAT AS lat, lng::FLOAT AS lng, numofthumbsup,
        floor(stated_time)::BIGINT AS seen_at
    FROM decoded_alerts
    WHERE source = 'topics' AND city IS NOT NULL AND floor(stated_time) BETWEEN 0 AND arrived + 60
)
QUALIFY seen_at > max(seen_at) OVER () - 300 AND row_number() OVER (
    PARTITION BY city, type, subtype, lat, lng ORDER BY seen_at DESC, numofthumbsup DESC NULLS LAST
) = 1
