SELECT city, make_timestamp(epoch_us(archive_hour))::DATE AS date, count(*) AS rows_in,
    count(*) FILTER (copy = 1) AS rows_kept, coalesce(sum(len(alerts)) FILTER (copy = 1), 0)::BIGINT AS alerts_kept
FROM (
    SELECT *, row_number() OVER (PARTITION BY city, time_stamp, alerts ORDER BY archive_hour) AS copy
    FROM archived_snapshots
)
GROUP BY ALL
