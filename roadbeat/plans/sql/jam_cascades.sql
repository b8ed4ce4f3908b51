WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM close_alert_pairs WHERE next_type = 'JAM' AND delay BETWEEN 1 AND 900
), chains AS (
    SELECT city, next_lat AS lat, next_lng AS lng, 1 AS hops,
        time_stamp AS origin_time_stamp, links.lat AS origin_lat, links.lng AS origin_lng
    FROM links
    WHERE type = 'ACCIDENT'
    UNION
    SELECT city, next_lat, next_lng, hops + 1, origin_time_stamp, origin_lat, origin_lng
    FROM chains JOIN links USING (city, lat, lng)
    WHERE type = 'JAM'
    -- Of the chains that reach a jam in the same number of hops, only that from the least origin can win.
    QUALIFY row_number() OVER (
        PARTITION BY city, next_lat, next_lng ORDER BY origin_time_stamp, origin_lat, origin_lng
    ) = 1
)
SELECT * FROM chains
QUALIFY row_number() OVER (PARTITION BY city, lat, lng ORDER BY hops, origin_time_stamp, origin_lat, origin_lng) = 1
