SELECT city, type, weekday, date, hour, lat, lng, subtype
FROM (SELECT * REPLACE (lat::FLOAT AS lat, lng::FLOAT AS lng) FROM dated_alerts)
QUALIFY row_number() OVER (
    PARTITION BY city, type, date, hour, lat, lng ORDER BY time_stamp DESC, subtype DESC NULLS LAST
) = 1
