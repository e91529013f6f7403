-- Per producer day, the arrival by which 50, 90, 99 and 100 per cent of its readings were there.
WITH running AS (
  SELECT year, month, day, loaded_at, COUNT(*) OVER (PARTITION BY year, month, day) AS readings,
    COUNT(*) OVER (PARTITION BY year, month, day ORDER BY loaded_at RANGE UNBOUNDED PRECEDING) AS arrived
  FROM observations
)
SELECT year, month, day, CAST(MAX(readings) AS BIGINT) AS readings,
  MIN(loaded_at) FILTER (100 * arrived >= 50 * readings) AS arrived_50,
  MIN(loaded_at) FILTER (100 * arrived >= 90 * readings) AS arrived_90,
  MIN(loaded_at) FILTER (100 * arrived >= 99 * readings) AS arrived_99,
  MAX(loaded_at) AS arrived_all
FROM running GROUP BY year, month, day
