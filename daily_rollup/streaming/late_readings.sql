-- Per day, readings arriving more than 48 hours after it ended.
SELECT year, month, day, COUNT(*) AS late_rows, MAX(loaded_at) AS last_loaded_at
FROM observations
WHERE loaded_at > CAST(make_date(year, month, day) + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 48 HOUR
GROUP BY 1, 2, 3
