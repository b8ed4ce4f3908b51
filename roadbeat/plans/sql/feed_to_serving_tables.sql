WITH survivors AS (
    SELECT c.city, type, subtype, lat, lng, make_timestamp((seen_at + utc_offset_s) * 1000000) AS local_time
    FROM decoded_alerts a JOIN cities c ON a.topic = c.city
    WHERE source = 'files' AND seen_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.city, type, lat, lng ORDER BY seen_at, subtype NULLS LAST) = 1
)
SELECT local_time::DATE AS date, city, type, count(*) AS count,
    count(DISTINCT coalesce(nullif(subtype, ''), type)) AS subtypes,
    count(DISTINCT (hour(local_time), lat::FLOAT, lng::FLOAT)) AS points
FROM survivors
GROUP BY ALL
