SELECT city, seen_at, observations, strftime(standard, '%Y-%m-%d %H:%M') AS standard_time,
    strftime(civil, '%Y-%m-%d %H:%M') AS civil_time, dayname(civil) AS civil_weekday,
    date_diff('second', standard, civil)::INTEGER AS shift_s, standard::DATE <> civil::DATE AS date_differs
FROM (
    SELECT *, make_timestamp((seen_at + utc_offset_s) * 1000000) AS standard,
        timezone(tz_name, to_timestamp(seen_at)) AS civil
    FROM (SELECT city, seen_at, count(*) AS observations FROM observations GROUP BY ALL) JOIN cities USING (city)
)
