-- The last write of every key on the topics, if it has not expired.
SELECT city, type, subtype, lat, lng, numofthumbsup, arrived_at AS written_at
FROM (
    SELECT * REPLACE (coalesce(subtype, '') AS subtype, lat::FLOAT AS lat, lng::FLOAT AS lng) FROM decoded_alerts
)
WHERE source = 'topics' AND city IS NOT NULL
    AND epoch_us(arrived_at) > (SELECT epoch_us(max(arrived_at)) FROM topic_messages) - 300000000
QUALIFY row_number() OVER (
    PARTITION BY city, type, subtype, lat, lng ORDER BY arrived_at DESC, topic DESC, msg_offset DESC, position DESC
) = 1
