WITH RECURSIVE one_way AS (
    SELECT * FROM close_alert_pairs WHERE type = next_type AND metres <= 100 AND delay <= 600
), links AS MATERIALIZED (
    SELECT city, type, lat, lng, next_lat, next_lng FROM one_way
    UNION
    SELECT city, type, next_lat, next_lng, lat, lng FROM one_way
), reached AS (
    SELECT city, type, lat, lng, {time_stamp: time_stamp, lat: lat, lng: lng} AS start FROM dated_alerts WHERE on_earth
    UNION
    SELECT city, type, next_lat, next_lng, start FROM reached JOIN links USING (city, type, lat, lng)
)
SELECT city, type, lat, lng, min(start).time_stamp AS lead_time_stamp, min(start).lat AS lead_lat,
    min(start).lng AS lead_lng, count(*) AS reports
FROM reached
GROUP BY city, type, lat, lng
