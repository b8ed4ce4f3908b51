SELECT city, type, window_start, count(*) AS observations, count(DISTINCT (lat, lng)) AS alerts,
    max(numofthumbsup) AS max_votes
FROM (SELECT *, seen_at // 300 * 300 - unnest([0, 300, 600]) AS window_start FROM usable_observations)
GROUP BY ALL
