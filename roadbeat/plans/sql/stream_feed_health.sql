WITH heard AS (
    SELECT DISTINCT topic, msg_offset, arrived_at, alerts IS NOT NULL AS is_good
    FROM decoded_texts
    WHERE source = 'topics'
), status AS (
    SELECT coalesce(topic, city) AS topic, city IS NOT NULL AS known, count(msg_offset) AS messages,
        count(*) FILTER (is_good) AS good_messages, max(arrived_at) FILTER (is_good) AS last_good_at
    FROM heard FULL JOIN cities ON topic = city
    GROUP BY 1, 2
)
SELECT *, ((SELECT epoch_us(max(arrived_at)) FROM heard) - epoch_us(last_good_at) < 300000000) IS NOT TRUE AS silent
FROM status
