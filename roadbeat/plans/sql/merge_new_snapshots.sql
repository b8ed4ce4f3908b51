SELECT city, type, lat, lng, subtype, numofthumbsup, time_stamp,
    CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER alert = 1 THEN 'added' ELSE 'replaced' END AS change
FROM (
    SELECT *, false AS is_new FROM stored_alerts
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM first_archived_sightings
)
WINDOW alert AS (PARTITION BY city, type, lat, lng)
QUALIFY row_number() OVER (alert ORDER BY time_stamp, is_new) = 1
