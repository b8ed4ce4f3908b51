SELECT city, type, subtype, lat, lng, numofthumbsup, category, label || ' - thumbs up: ' || numofthumbsup AS title
FROM active_alerts JOIN marker_rules USING (type, label)
