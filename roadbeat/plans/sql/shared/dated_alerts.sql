-- The stored alerts that have a type, with their local date and hour, their label and their grid cell.
SELECT
    *,
    make_timestamp(time_stamp * 1000000)::DATE AS date,
    hour(make_timestamp(time_stamp * 1000000))::INTEGER AS hour,
    coalesce(nullif(subtype, ''), type) AS label,
    abs(lat) <= 90 AND abs(lng) <= 180 AS on_earth,
    TRY_CAST(floor(256 * lat) AS INTEGER) AS cell_y,
    TRY_CAST(floor(256 * lng) AS INTEGER) AS cell_x
FROM stored_alerts
WHERE type IS NOT NULL
