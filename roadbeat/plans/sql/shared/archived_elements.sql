-- Every element of every archived list, with its numbers read from their text.
WITH elements AS (
    SELECT city, archive_hour, time_stamp, unnest(alerts) AS alert, generate_subscripts(alerts, 1) - 1 AS position
    FROM archived_snapshots
), parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END
        FOR text IN [alert.latitude, alert.longitude, alert.numofthumbsup]
    ] AS numbers
    FROM elements
)
SELECT city, archive_hour, time_stamp, alert, position::INTEGER AS position,
    CASE WHEN time_stamp BETWEEN 0 AND 4e9 THEN floor(time_stamp)::BIGINT END AS seen_at,
    alert.type AS type, alert.subtype AS subtype, numbers[1] AS lat, numbers[2] AS lng,
    TRY_CAST(trunc(numbers[3]) AS INTEGER) AS numofthumbsup
FROM parsed
