-- Requested valid days that the target still lacks, per job.
WITH parsed AS (
  SELECT *, CASE WHEN (length(date_arg) = 8 AND regexp_full_match(date_arg, '[0-9]{8}') AND try_strptime(date_arg, '%Y%m%d') IS NOT NULL) THEN CAST(try_strptime(date_arg, '%Y%m%d') AS DATE) END AS d
  FROM date_requests
), listed AS (
  SELECT DISTINCT target, year, month, day FROM published_days
  WHERE (target = 'file' AND marker) OR target = 'table'
)
SELECT DISTINCT job, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day
FROM parsed p
WHERE d IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM listed l WHERE l.target = p.job AND l.year = year(p.d) AND l.month = month(p.d) AND l.day = day(p.d)
)
