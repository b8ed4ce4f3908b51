-- Every second in which a live key was seen, with its highest votes in that second.
SELECT city, type, coalesce(subtype, '') AS subtype, lat::FLOAT AS lat, lng::FLOAT AS lng, seen_at,
    max(numofthumbsup) AS numofthumbsup
FROM usable_observations
GROUP BY 1, 2, 3, 4, 5, 6
