-- Days each target holds (file days only with their marker).
WITH listed AS (
  SELECT DISTINCT target, year, month, day FROM published_days
  WHERE (target = 'file' AND marker) OR target = 'table'
)
SELECT target, year, month, day FROM listed
