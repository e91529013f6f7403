-- Averages of published days without and with the readings that came after publication.
WITH committed AS (
  SELECT target, year, month, day, MIN(committed_at) AS committed_at FROM published_days
  WHERE committed_at IS NOT NULL AND (target = 'table' OR (target = 'file' AND marker))
  GROUP BY ALL
)
SELECT c.target, o.year, o.month, o.day, o.branch_name, COUNT(*) FILTER (loaded_at > committed_at) AS late_rows,
  AVG(temp) FILTER (loaded_at <= committed_at) AS published_avg_temp, AVG(rain) FILTER (loaded_at <= committed_at) AS published_avg_rain,
  AVG(snow) FILTER (loaded_at <= committed_at) AS published_avg_snow,
  AVG(cloud_cover_total) FILTER (loaded_at <= committed_at) AS published_avg_cloud_cover_total,
  AVG(cloud_cover_lowmiddle) FILTER (loaded_at <= committed_at) AS published_avg_cloud_cover_lowmiddle,
  AVG(cloud_lowest) FILTER (loaded_at <= committed_at) AS published_avg_cloud_lowest,
  AVG(humidity) FILTER (loaded_at <= committed_at) AS published_avg_humidity,
  AVG(wind_speed) FILTER (loaded_at <= committed_at) AS published_avg_wind_speed,
  AVG(pressure_local) FILTER (loaded_at <= committed_at) AS published_avg_pressure_local,
  AVG(pressure_sea) FILTER (loaded_at <= committed_at) AS published_avg_pressure_sea,
  AVG(pressure_vaper) FILTER (loaded_at <= committed_at) AS published_avg_pressure_vaper,
  AVG(dew_point) FILTER (loaded_at <= committed_at) AS published_avg_dew_point,
  AVG(temp) AS current_avg_temp, AVG(rain) AS current_avg_rain, AVG(snow) AS current_avg_snow,
  AVG(cloud_cover_total) AS current_avg_cloud_cover_total, AVG(cloud_cover_lowmiddle) AS current_avg_cloud_cover_lowmiddle,
  AVG(cloud_lowest) AS current_avg_cloud_lowest, AVG(humidity) AS current_avg_humidity, AVG(wind_speed) AS current_avg_wind_speed,
  AVG(pressure_local) AS current_avg_pressure_local, AVG(pressure_sea) AS current_avg_pressure_sea,
  AVG(pressure_vaper) AS current_avg_pressure_vaper, AVG(dew_point) AS current_avg_dew_point
FROM observations o JOIN committed c ON o.year = c.year AND o.month = c.month AND o.day = c.day
GROUP BY c.target, o.year, o.month, o.day, o.branch_name
HAVING late_rows > 0
