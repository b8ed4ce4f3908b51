-- The alerts of collector lines and topic messages that have a string type and valid coordinates.
SELECT * FROM (
    SELECT *, alert ->> '$.type' AS type,
        CASE WHEN json_type(alert, '$.subType') = 'VARCHAR' THEN alert ->> '$.subType' END AS subtype,
        TRY_CAST(alert ->> '$.latitude' AS DOUBLE) AS lat,
        TRY_CAST(alert ->> '$.longitude' AS DOUBLE) AS lng,
        TRY_CAST(trunc(TRY_CAST(alert ->> '$.numOfThumbsUp' AS DOUBLE)) AS INTEGER) AS numofthumbsup
    FROM (
        SELECT * EXCLUDE (text, doc, alerts), unnest(alerts) AS alert, generate_subscripts(alerts, 1) AS position
        FROM decoded_texts
    )
)
WHERE json_type(alert, '$.type') = 'VARCHAR' AND abs(lat) <= 90 AND abs(lng) <= 180
