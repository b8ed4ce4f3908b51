SELECT * EXCLUDE (local_time), strftime(local_time, '%Y-%m-%d %H:%M') AS datetime, dayname(local_time) AS weekday
FROM first_archived_sightings
