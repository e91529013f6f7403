-- Station(s) with the highest clean daily mean per day.
WITH daily AS (
  SELECT branch_name, year, month, day, make_date(year, month, day) AS date, AVG(temp) AS mean_temp
  FROM observations
  WHERE branch_name IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> -99
  GROUP BY branch_name, year, month, day
)
SELECT year, month, day, branch_name, mean_temp
FROM daily
QUALIFY mean_temp = MAX(mean_temp) OVER (PARTITION BY year, month, day)
