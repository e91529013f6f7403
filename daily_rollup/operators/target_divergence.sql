-- Days held by exactly one target.
WITH listed AS (
  SELECT DISTINCT target, year, month, day FROM published_days
  WHERE (target = 'file' AND marker) OR target = 'table'
)
SELECT year, month, day, MIN(target) AS held_by FROM listed
GROUP BY year, month, day HAVING COUNT(*) = 1
