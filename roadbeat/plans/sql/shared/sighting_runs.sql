-- Each alert's runs of sightings that are less than 300 seconds apart.
WITH seconds AS (
    SELECT city, type, lat, lng, seen_at, max(numofthumbsup) AS votes,
        coalesce(seen_at - lag(seen_at) OVER (PARTITION BY city, type, lat, lng ORDER BY seen_at), 300) AS gap
    FROM usable_observations
    GROUP BY city, type, lat, lng, seen_at
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 300) OVER (PARTITION BY city, type, lat, lng ORDER BY seen_at) AS episode
    FROM seconds
)
SELECT city, type, lat, lng, episode::INTEGER AS episode, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
    count(*) AS sightings, max(votes) AS peak_votes
FROM numbered
GROUP BY ALL
