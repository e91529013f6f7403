-- Clean daily mean against the station monthly mean of daily means.
WITH daily AS (
  SELECT branch_name, year, month, day, make_date(year, month, day) AS date, AVG(temp) AS mean_temp
  FROM observations
  WHERE branch_name IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> -99
  GROUP BY branch_name, year, month, day
)
SELECT branch_name, year, month, day, mean_temp,
  AVG(mean_temp) OVER (PARTITION BY branch_name, year, month) AS month_mean,
  mean_temp - AVG(mean_temp) OVER (PARTITION BY branch_name, year, month) AS anomaly
FROM daily
