-- Seven-day rolling mean of clean daily means.
WITH daily AS (
  SELECT branch_name, year, month, day, make_date(year, month, day) AS date, AVG(temp) AS mean_temp
  FROM observations
  WHERE branch_name IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> -99
  GROUP BY branch_name, year, month, day
)
SELECT a.branch_name, a.year, a.month, a.day,
  AVG(b.mean_temp) AS rolling_mean, CAST(COUNT(*) AS INT) AS days_used
FROM daily a JOIN daily b
  ON a.branch_name = b.branch_name AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY 1, 2, 3, 4
