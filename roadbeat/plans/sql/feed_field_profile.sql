WITH lines AS (SELECT * FROM decoded_texts WHERE source = 'files'), objects AS (
    SELECT file_path, line_no, 'snapshot' AS level, doc AS object FROM lines
    UNION ALL
    SELECT file_path, line_no, 'alert', unnest(alerts) FROM lines
), members AS (
    SELECT *, unnest(list_distinct(json_keys(object))) AS field FROM objects WHERE json_type(object) = 'OBJECT'
)
SELECT level, field,
    CASE json_type(object, '/' || replace(replace(field, '~', '~0'), '/', '~1'))
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS kind,
    count(*) AS occurrences, count(DISTINCT (file_path, line_no)) AS lines
FROM members
GROUP BY ALL
