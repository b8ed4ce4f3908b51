SELECT city, lag(poll) OVER (PARTITION BY city ORDER BY poll) AS last_poll, poll AS next_poll, poll - last_poll AS gap_s
FROM (
    SELECT DISTINCT city, floor(time_stamp)::BIGINT AS poll
    FROM archived_snapshots
    WHERE time_stamp BETWEEN 0 AND 4e9 AND alerts IS NOT NULL
)
QUALIFY gap_s > 300
