-- Per day of 2024: readings, requests and the state of both targets.
WITH parsed AS (
  SELECT *, CASE WHEN (length(date_arg) = 8 AND regexp_full_match(date_arg, '[0-9]{8}') AND try_strptime(date_arg, '%Y%m%d') IS NOT NULL) THEN CAST(try_strptime(date_arg, '%Y%m%d') AS DATE) END AS d
  FROM date_requests
), days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d)
), readings AS (
  SELECT year, month, day, COUNT(*) AS n FROM observations GROUP BY 1, 2, 3
), reqs AS (
  SELECT CAST(d AS DATE) AS date, COUNT(*) AS n FROM parsed WHERE d IS NOT NULL GROUP BY 1
), state AS (
  SELECT year, month, day,
    bool_or(target = 'file' AND coalesce(marker, false)) AS file_marked,
    bool_or(target = 'file') AS file_listed,
    bool_or(target = 'table') AS table_listed
  FROM published_days GROUP BY 1, 2, 3
)
SELECT CAST(year(days.date) AS INT) AS year, CAST(month(days.date) AS INT) AS month, CAST(day(days.date) AS INT) AS day,
  CAST(coalesce(r.n, 0) AS BIGINT) AS readings, CAST(coalesce(q.n, 0) AS BIGINT) AS requests,
  coalesce(s.file_marked, false) AS file_published,
  coalesce(s.file_listed, false) AND NOT coalesce(s.file_marked, false) AS file_half_written,
  coalesce(s.table_listed, false) AS table_published
FROM days
LEFT JOIN readings r ON r.year = year(days.date) AND r.month = month(days.date) AND r.day = day(days.date)
LEFT JOIN reqs q ON q.date = days.date
LEFT JOIN state s ON s.year = year(days.date) AND s.month = month(days.date) AND s.day = day(days.date)
