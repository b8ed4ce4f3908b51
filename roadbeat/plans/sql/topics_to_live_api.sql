SELECT unnest(['api', 'api_geojson']) AS route, city, count(type) AS alerts,
    coalesce(sum(numofthumbsup::BIGINT + 10), 0)::BIGINT AS total_impact
FROM live_writes FULL JOIN cities USING (city)
GROUP BY city
