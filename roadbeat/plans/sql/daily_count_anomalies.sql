WITH counts AS (
    SELECT city, type, date, count(time_stamp) AS count
    FROM (SELECT DISTINCT city, date FROM dated_alerts)
    JOIN (SELECT DISTINCT city, type FROM dated_alerts) USING (city)
    LEFT JOIN dated_alerts USING (city, type, date)
    GROUP BY ALL
), centred AS (
    SELECT *, median(count) OVER (PARTITION BY city, type, isodow(date) > 5) AS typical FROM counts
), measured AS (
    SELECT *, median(abs(count - typical)) OVER (PARTITION BY city, type, isodow(date) > 5) AS spread FROM centred
)
SELECT *, (count - typical) / greatest(spread, 1) AS score FROM measured WHERE abs(score) > 5
