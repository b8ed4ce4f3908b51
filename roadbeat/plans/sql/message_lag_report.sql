SELECT topic, arrived // 3600 * 3600 AS hour_start, count(*) AS messages, count(seen_at) AS timed,
    count(*) FILTER (arrived - seen_at >= 300) AS stale, count(*) FILTER (seen_at < seen_before) AS out_of_order,
    max(arrived - seen_at) AS max_lag_s
FROM (
    SELECT *, lag(seen_at IGNORE NULLS) OVER (PARTITION BY topic ORDER BY msg_offset) AS seen_before
    FROM (SELECT DISTINCT topic, msg_offset, arrived, seen_at FROM decoded_texts WHERE source = 'topics')
)
GROUP BY ALL
