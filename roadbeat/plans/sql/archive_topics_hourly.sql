SELECT topic, filed::DATE AS date, hour(filed)::INTEGER AS hour, count(*) AS messages,
    count(*) FILTER (seen_at IS NULL) AS untimed, coalesce(sum(strlen(text)), 0)::BIGINT AS payload_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (
    SELECT DISTINCT topic, msg_offset, text, seen_at, make_timestamp(coalesce(seen_at, arrived) * 1000000) AS filed
    FROM decoded_texts
    WHERE source = 'topics'
)
GROUP BY ALL
