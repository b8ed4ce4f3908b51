-- The earliest usable sighting of every archived alert, with its local time.
SELECT city, type, lat, lng, subtype, numofthumbsup, seen_at, seen_at + utc_offset_s AS time_stamp,
    make_timestamp((seen_at + utc_offset_s) * 1000000) AS local_time
FROM archived_elements JOIN cities USING (city)
WHERE seen_at IS NOT NULL AND type IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
QUALIFY row_number() OVER (
    PARTITION BY city, type, lat, lng ORDER BY seen_at, subtype NULLS LAST, numofthumbsup NULLS LAST
) = 1
