-- Daily lowest, highest and mean valid temperature per station.
SELECT branch_name, year, month, day,
  MIN(temp) AS min_temp, MAX(temp) AS max_temp, AVG(temp) AS mean_temp, COUNT(*) AS valid_readings
FROM observations
WHERE branch_name IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> -99
GROUP BY 1, 2, 3, 4
