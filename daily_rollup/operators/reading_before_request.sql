-- Per valid request, the newest reading of its day that had arrived when the job started.
WITH asked AS (
  SELECT request_id, job, requested_at, try_strptime(date_arg, '%Y%m%d') AS d
  FROM date_requests WHERE regexp_full_match(date_arg, '[0-9]{8}')
), ranked AS (
  SELECT a.request_id, o.loaded_at, o.obs_id, o.station_id,
    ROW_NUMBER() OVER (PARTITION BY a.request_id ORDER BY o.loaded_at DESC, o.obs_id DESC, o.station_id DESC NULLS LAST) AS place
  FROM asked a JOIN observations o
    ON o.year = year(d) AND o.month = month(d) AND o.day = day(d) AND o.loaded_at <= a.requested_at
)
SELECT a.request_id, a.job, a.requested_at, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day,
  r.loaded_at, r.obs_id, r.station_id, (epoch_us(a.requested_at) - epoch_us(r.loaded_at)) // 60000000 AS minutes_old
FROM asked a LEFT JOIN ranked r ON r.request_id = a.request_id AND r.place = 1
WHERE d IS NOT NULL
