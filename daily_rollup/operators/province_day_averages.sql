-- Averages per forecast region and day over registered stations.
SELECT s.province, o.year, o.month, o.day,
  COUNT(DISTINCT o.station_id) AS stations, COUNT(*) AS readings,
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
  AVG(o.dew_point) AS avg_dew_point
FROM observations o JOIN stations s ON o.station_id = s.station_id
GROUP BY 1, 2, 3, 4
