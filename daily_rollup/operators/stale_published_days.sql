-- Published days that received readings after their commit.
WITH committed AS (
  SELECT target, year, month, day, MIN(committed_at) AS committed_at
  FROM published_days
  WHERE ((target = 'file' AND marker) OR target = 'table') AND committed_at IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT c.target, c.year, c.month, c.day, c.committed_at, COUNT(*) AS late_rows, MAX(o.loaded_at) AS last_loaded_at
FROM committed c JOIN observations o ON o.year = c.year AND o.month = c.month AND o.day = c.day
WHERE o.loaded_at > c.committed_at
GROUP BY 1, 2, 3, 4, 5
