-- Frost days and observed days per station and month.
WITH mins AS (
  SELECT branch_name, year, month, day, MIN(temp) AS low
  FROM observations WHERE branch_name IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> -99
  GROUP BY 1, 2, 3, 4
)
SELECT branch_name, year, month, COUNT(*) FILTER (WHERE low < 0) AS frost_days, COUNT(*) AS observed_days
FROM mins GROUP BY 1, 2, 3
