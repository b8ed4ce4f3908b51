SELECT * EXCLUDE (time_stamp, local_time), strftime(local_time, '%Y-%m-%d %H:%M') AS datetime
FROM first_archived_sightings
