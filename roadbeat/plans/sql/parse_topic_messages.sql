SELECT DISTINCT topic, msg_offset,
    CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN city IS NULL THEN 'no_city'
        WHEN seen_at IS NULL THEN 'no_time'
        WHEN alerts IS NULL THEN 'no_alerts'
        WHEN city <> topic THEN 'city_mismatch'
        ELSE 'ok'
    END AS status,
    city, CASE WHEN seen_at IS NOT NULL THEN stated_time END AS time_stamp, len(alerts)::INTEGER AS alert_count
FROM decoded_texts
WHERE source = 'topics'
