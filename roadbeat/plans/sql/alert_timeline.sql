SELECT city, row_number() OVER in_time AS position, time_stamp, type, lat, lng,
    time_stamp - lag(time_stamp) OVER in_time AS gap_s
FROM stored_alerts
WINDOW in_time AS (PARTITION BY city ORDER BY time_stamp, type NULLS LAST, lat, lng)
