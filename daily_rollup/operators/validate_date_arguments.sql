-- Distinct date arguments, how often given, and their parsed parts.
WITH parsed AS (
  SELECT *, CASE WHEN (length(date_arg) = 8 AND regexp_full_match(date_arg, '[0-9]{8}') AND try_strptime(date_arg, '%Y%m%d') IS NOT NULL) THEN CAST(try_strptime(date_arg, '%Y%m%d') AS DATE) END AS d
  FROM date_requests
)
SELECT date_arg, COUNT(*) AS requests, d IS NOT NULL AS valid,
  CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day
FROM parsed WHERE date_arg IS NOT NULL
GROUP BY date_arg, d
