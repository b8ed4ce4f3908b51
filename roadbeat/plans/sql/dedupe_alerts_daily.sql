SELECT city, date, type, lat, lng, seen_at, subtype, numofthumbsup
FROM local_observations
QUALIFY row_number() OVER (
    PARTITION BY city, date, type, lat, lng ORDER BY seen_at, subtype NULLS LAST, numofthumbsup NULLS LAST
) = 1
