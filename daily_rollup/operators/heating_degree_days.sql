-- Monthly heating degree days, base 18, from clean daily means.
WITH daily AS (
  SELECT branch_name, year, month, day, make_date(year, month, day) AS date, AVG(temp) AS mean_temp
  FROM observations
  WHERE branch_name IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> -99
  GROUP BY branch_name, year, month, day
)
SELECT branch_name, year, month, SUM(greatest(0.0, 18.0 - mean_temp)) AS hdd, COUNT(*) AS days
FROM daily GROUP BY 1, 2, 3
