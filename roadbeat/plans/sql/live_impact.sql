SELECT city, type, subtype, lat, lng, numofthumbsup, numofthumbsup::BIGINT + 10 AS impact,
    label || ' - thumbs up: ' || numofthumbsup AS title, centre_lat, centre_lng
FROM active_alerts LEFT JOIN cities USING (city)
