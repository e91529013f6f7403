-- Replacement rows for table days that received late readings.
WITH committed AS (
  SELECT year, month, day, MIN(committed_at) AS committed_at
  FROM published_days WHERE target = 'table' AND committed_at IS NOT NULL
  GROUP BY 1, 2, 3
), stale AS (
  SELECT DISTINCT c.year, c.month, c.day FROM committed c
  JOIN observations o ON o.year = c.year AND o.month = c.month AND o.day = c.day
  WHERE o.loaded_at > c.committed_at
)
SELECT o.branch_name,
  AVG(o.temp) AS avg_temp,
  AVG(o.rain) AS avg_rain,
  AVG(o.snow) AS avg_snow,
  AVG(o.cloud_cover_total) AS avg_cloud_cover_total,
  AVG(o.cloud_cover_lowmiddle) AS avg_cloud_cover_lowmiddle,
  AVG(o.cloud_lowest) AS avg_cloud_lowest,
  AVG(o.humidity) AS avg_humidity,
  AVG(o.wind_speed) AS avg_wind_speed,
  AVG(o.pressure_local) AS avg_pressure_local,
  AVG(o.pressure_sea) AS avg_pressure_sea,
  AVG(o.pressure_vaper) AS avg_pressure_vaper,
  AVG(o.dew_point) AS avg_dew_point,
  o.year, o.month, o.day
FROM observations o JOIN stale s ON o.year = s.year AND o.month = s.month AND o.day = s.day
GROUP BY o.branch_name, o.year, o.month, o.day
