-- Runs of at least three consecutive hot days per station.
WITH daily AS (
  SELECT branch_name, year, month, day, make_date(year, month, day) AS date, AVG(temp) AS mean_temp
  FROM observations
  WHERE branch_name IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> -99
  GROUP BY branch_name, year, month, day
), hot AS (
  SELECT branch_name, date, mean_temp,
    date - CAST(ROW_NUMBER() OVER (PARTITION BY branch_name ORDER BY date) AS INT) AS grp
  FROM daily WHERE mean_temp >= 25.0
)
SELECT branch_name, MIN(date) AS start_date, MAX(date) AS end_date, CAST(COUNT(*) AS INT) AS days,
  MAX(mean_temp) AS peak_mean
FROM hot GROUP BY branch_name, grp HAVING COUNT(*) >= 3
