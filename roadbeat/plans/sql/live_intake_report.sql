WITH messages AS (
    SELECT DISTINCT ON (topic, msg_offset) topic, alerts,
        CASE
            WHEN doc IS NULL THEN 'not_object'
            WHEN city IS NULL THEN 'no_city'
            WHEN alerts IS NULL THEN 'no_alerts'
        END AS fault
    FROM decoded_texts
    WHERE source = 'topics'
)
SELECT topic, 'message' AS level, fault AS outcome, count(*) AS count FROM messages WHERE fault IS NOT NULL GROUP BY ALL
UNION ALL
SELECT topic, 'alert',
    CASE
        WHEN json_type(alert) IS DISTINCT FROM 'OBJECT' THEN 'null_alert'
        WHEN json_type(alert, '$.type') IS DISTINCT FROM 'VARCHAR' THEN 'no_type'
        WHEN (abs(TRY_CAST(alert ->> '$.latitude' AS DOUBLE)) <= 90) IS NOT TRUE THEN 'bad_latitude'
        WHEN (abs(TRY_CAST(alert ->> '$.longitude' AS DOUBLE)) <= 180) IS NOT TRUE THEN 'bad_longitude'
        ELSE 'accepted'
    END,
    count(*)
FROM (SELECT topic, unnest(alerts) AS alert FROM messages WHERE fault IS NULL)
GROUP BY ALL
