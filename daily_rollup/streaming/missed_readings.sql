-- Per valid request, the readings of its day that arrived in the ten days after it.
WITH asked AS (
  SELECT request_id, job, requested_at, try_strptime(date_arg, '%Y%m%d') AS d
  FROM date_requests WHERE regexp_full_match(date_arg, '[0-9]{8}')
)
SELECT a.request_id, a.job, a.requested_at, o.year, o.month, o.day, COUNT(*) AS missed_rows, MAX(o.loaded_at) AS last_missed_at
FROM asked a JOIN observations o ON o.year = year(a.d) AND o.month = month(a.d) AND o.day = day(a.d)
  AND o.loaded_at > a.requested_at AND o.loaded_at <= a.requested_at + INTERVAL 240 HOUR
GROUP BY ALL
