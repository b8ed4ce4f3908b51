SELECT city, type, observations, sightings, episodes, alerts, (episodes - alerts) / episodes AS lost_share
FROM (
    SELECT city, type, count(*) AS observations, count(DISTINCT (lat, lng, seen_at)) AS sightings,
        count(DISTINCT (lat, lng)) AS alerts
    FROM usable_observations
    GROUP BY ALL
)
JOIN (SELECT city, type, count(*) AS episodes FROM sighting_runs GROUP BY ALL) USING (city, type)
