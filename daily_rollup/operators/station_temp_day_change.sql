-- Day-over-day change of clean daily means.
WITH daily AS (
  SELECT branch_name, year, month, day, make_date(year, month, day) AS date, AVG(temp) AS mean_temp
  FROM observations
  WHERE branch_name IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> -99
  GROUP BY branch_name, year, month, day
)
SELECT a.branch_name, a.year, a.month, a.day, a.mean_temp, a.mean_temp - b.mean_temp AS change
FROM daily a LEFT JOIN daily b
  ON a.branch_name = b.branch_name AND b.date = a.date - INTERVAL 1 DAY
