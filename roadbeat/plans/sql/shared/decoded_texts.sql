-- Collector lines and topic messages. `doc` is null unless the text is one JSON object.
WITH texts AS (
    SELECT 'files' AS source, regexp_replace(string_split(file_path, '/')[-1], '\.txt$', '') AS topic,
        file_path, line_no, line_text AS text
    FROM feed_lines
    UNION ALL BY NAME
    SELECT 'topics' AS source, topic, msg_offset, arrived_at, payload AS text FROM topic_messages
), objects AS (
    -- DuckDB also takes a bare NaN or Infinity and a trailing comma, none of which is JSON.
    SELECT *, regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]') AS is_lax,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') AND NOT is_lax THEN text::JSON END AS doc
    FROM texts
)
SELECT *, epoch_us(arrived_at) // 1000000 AS arrived,
    CASE WHEN json_type(doc, '$.city') = 'VARCHAR' THEN doc ->> '$.city' END AS city,
    TRY_CAST(doc ->> '$.time_stamp' AS DOUBLE) AS stated_time,
    CASE WHEN stated_time BETWEEN 0 AND 4e9 THEN floor(stated_time)::BIGINT END AS seen_at,
    CASE WHEN json_type(doc, '$.alerts') = 'ARRAY' THEN json_extract(doc, '$.alerts[*]') END AS alerts
FROM objects
