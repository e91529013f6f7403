-- Rows republished for file days listed only without a marker.
WITH half AS (
  SELECT year, month, day FROM published_days WHERE target = 'file'
  GROUP BY 1, 2, 3 HAVING NOT bool_or(coalesce(marker, false))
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
FROM observations o JOIN half h ON o.year = h.year AND o.month = h.month AND o.day = h.day
GROUP BY o.branch_name, o.year, o.month, o.day
